WITH seen AS (
  SELECT sensor_id, count(*) AS n, make_timestamp(max(epoch_us(event_time))) AS last_seen
  FROM readings
  WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
  GROUP BY sensor_id
)
SELECT sensor_id, building_id, coalesce(n, 0) AS n_readings, last_seen,
       CASE WHEN sensors.sensor_id IS NULL THEN 'unregistered'
            WHEN n IS NULL THEN 'never_seen'
            WHEN last_seen < max(last_seen) OVER () - INTERVAL 24 HOURS THEN 'silent'
            ELSE 'live' END AS status
FROM seen FULL JOIN sensors USING (sensor_id)
