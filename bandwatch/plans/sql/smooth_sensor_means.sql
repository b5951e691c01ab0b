WITH RECURSIVE minutes AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY minute_start) AS position
  FROM (
    SELECT sensor_id,
           make_timestamp(floor(second / 60)::BIGINT * 60000000) AS minute_start,
           avg(temperature) AS mean_temp
    FROM ${timed_readings}
    WHERE sensor_id IS NOT NULL AND temperature BETWEEN -100 AND 100
    GROUP BY ALL
  )
), smoothed AS (
  SELECT *, mean_temp AS smoothed_temp FROM minutes WHERE position = 1
  UNION ALL
  SELECT m.*, 0.2 * m.mean_temp + 0.8 * s.smoothed_temp
  FROM smoothed s JOIN minutes m ON m.sensor_id = s.sensor_id AND m.position = s.position + 1
)
SELECT * EXCLUDE (position) FROM smoothed
