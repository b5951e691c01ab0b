WITH instants AS (
  SELECT sensor_id, epoch_us(event_time) AS us, avg(temperature) AS t, avg(humidity) AS h
  FROM readings
  WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
  GROUP BY ALL
), spans AS (
  SELECT *, least(lead(us, 1, us) OVER (PARTITION BY sensor_id ORDER BY us) - us, 30000000) AS held
  FROM instants
), fired AS (
  SELECT DISTINCT sensor_id, us, held, code
  FROM spans
  JOIN ${typed_rules}
    ON t > temperature_min AND t < temperature_max OR h > humidity_min AND h < humidity_max
  WHERE code IS NOT NULL
)
SELECT sensor_id, code, count(*) AS instants, sum(held)::BIGINT AS micros_in_band
FROM fired
GROUP BY ALL
