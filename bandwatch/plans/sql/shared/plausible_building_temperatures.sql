-- Each building's rounded mean of plausible temperatures per window.
SELECT building_id, start, sign(st) * ((200 * abs(st) + nt) // (2 * nt)) / 100 AS avg_temp
FROM (
  SELECT building_id, start, sum(temperature) AS st, count(*) AS nt
  FROM ${windowed_readings} JOIN sensors USING (sensor_id)
  WHERE building_id IS NOT NULL AND temperature BETWEEN -100 AND 100
  GROUP BY ALL
)
