WITH judged AS (
  SELECT sensor_id, count(*) AS n,
         avg(((temperature BETWEEN -100 AND 100 AND humidity BETWEEN 20 AND 100
               AND event_time IS NOT NULL) IS NOT TRUE)::INT) AS share
  FROM readings
  GROUP BY sensor_id
)
SELECT model, year(make_timestamp(epoch_us(installed_at)))::INT AS installed_year,
       count(*) AS sensors, count(*) - count(n) AS mute_sensors,
       sum(coalesce(n, 0))::BIGINT AS n_readings, avg(share) AS faulty_share
FROM sensors LEFT JOIN judged USING (sensor_id)
GROUP BY ALL
