WITH RECURSIVE fitted AS (
  SELECT *, 0 AS pass, 0::DOUBLE AS bias FROM ${hourly_cells}
  UNION ALL
  SELECT building_id, sensor_id, hour, value, pass + 1,
         avg(value - level) OVER (PARTITION BY sensor_id)
  FROM (SELECT *, avg(value - bias) OVER (PARTITION BY building_id, hour) AS level FROM fitted)
  WHERE pass < 10
)
SELECT sensor_id, building_id, count(*) AS n_hours, any_value(bias) AS bias
FROM fitted
WHERE pass = 10
GROUP BY ALL
