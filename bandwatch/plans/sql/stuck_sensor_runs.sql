WITH numbered AS (
  SELECT *,
         row_number() OVER (PARTITION BY sensor_id ORDER BY event_time, temperature, humidity)
           - row_number() OVER (PARTITION BY sensor_id, temperature, humidity ORDER BY event_time)
           AS run
  FROM (SELECT DISTINCT * FROM readings WHERE COLUMNS(*) IS NOT NULL)
)
SELECT sensor_id, make_timestamp(min(epoch_us(event_time))) AS run_start,
       make_timestamp(max(epoch_us(event_time))) AS run_end, temperature, humidity,
       count(*) AS n_readings
FROM numbered
GROUP BY sensor_id, temperature, humidity, run
HAVING count(*) >= 15
