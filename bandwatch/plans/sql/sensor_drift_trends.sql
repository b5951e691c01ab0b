WITH residuals AS (
  SELECT sensor_id, hour, value - median(value) OVER building_hour AS residual
  FROM ${hourly_cells}
  WINDOW building_hour AS (PARTITION BY building_id, hour)
  QUALIFY count(*) OVER building_hour >= 3
)
SELECT sensor_id, count(*) AS n_hours, avg(residual) AS mean_residual,
       regr_slope(residual, hour) * 24 AS drift_per_day
FROM residuals
GROUP BY sensor_id
HAVING count(*) >= 5
