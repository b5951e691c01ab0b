WITH complete AS (
  FROM readings WHERE COLUMNS(*) IS NOT NULL
), models AS (
  SELECT sensor_id, avg(temperature) AS mt, avg(humidity) AS mh,
         stddev_samp(temperature) AS st, stddev_samp(humidity) AS sh, corr(temperature, humidity) AS r
  FROM complete
  WHERE temperature BETWEEN -100 AND 100 AND humidity BETWEEN 20 AND 100
  GROUP BY sensor_id
  HAVING count(*) >= 30 AND st > 0 AND sh > 0 AND r * r < 0.999
), standardized AS (
  SELECT *, (temperature - mt) / st AS zt, (humidity - mh) / sh AS zh
  FROM complete JOIN models USING (sensor_id)
)
SELECT sensor_id, make_timestamp(epoch_us(event_time)) AS event_time, temperature, humidity,
       (zt * zt - 2 * r * zt * zh + zh * zh) / (1 - r * r) AS score
FROM standardized
WHERE score > 13.82
