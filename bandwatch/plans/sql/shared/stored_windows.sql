-- Rounded window means of the stored readings for the fleet, each sensor and each building.
WITH sums AS (
  SELECT CASE WHEN grouping(sensor_id) = 0 THEN 'sensor'
              WHEN grouping(building_id) = 0 THEN 'building' ELSE 'fleet' END AS scope,
         sensor_id, building_id, start, count(*) AS n_readings,
         sum(temperature) AS st, count(temperature) AS nt, sum(humidity) AS sh, count(humidity) AS nh
  FROM ${windowed_readings} LEFT JOIN sensors USING (sensor_id)
  GROUP BY GROUPING SETS ((start), (start, sensor_id), (start, building_id))
)
SELECT scope, sensor_id, building_id, start, n_readings,
       make_timestamp(start * 1000000) AS win_start,
       make_timestamp((start + 60) * 1000000) AS win_end,
       sign(st) * ((200 * abs(st) + nt) // (2 * nt)) / 100 AS avg_temp,
       sign(sh) * ((200 * abs(sh) + nh) // (2 * nh)) / 100 AS avg_hum
FROM sums
WHERE scope = 'fleet' OR coalesce(sensor_id, building_id) IS NOT NULL
