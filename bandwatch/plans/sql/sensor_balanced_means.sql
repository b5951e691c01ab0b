SELECT make_timestamp(start * 1000000) AS win_start, count(*) AS n_sensors,
       avg(t) AS balanced_temp, avg(h) AS balanced_hum, median(t) AS median_temp,
       median(h) AS median_hum
FROM (
  SELECT start, avg(temperature) AS t, avg(humidity) AS h
  FROM ${windowed_readings}
  WHERE sensor_id IS NOT NULL
  GROUP BY start, sensor_id
)
GROUP BY start
