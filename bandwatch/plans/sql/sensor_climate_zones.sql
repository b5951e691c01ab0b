WITH RECURSIVE cells AS MATERIALIZED (
  FROM ${hourly_cells}
), links AS MATERIALIZED (
  SELECT a.sensor_id, b.sensor_id AS other
  FROM cells a JOIN cells b USING (building_id, hour)
  GROUP BY ALL
  HAVING count(*) >= 8 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
     AND corr(a.value, b.value) >= 0.97
), reached AS (
  SELECT DISTINCT sensor_id, building_id, sensor_id AS member FROM cells
  UNION
  SELECT r.sensor_id, r.building_id, l.other FROM reached r JOIN links l ON l.sensor_id = r.member
)
SELECT sensor_id, building_id, min(member) AS zone_id, count(*) AS zone_size
FROM reached
GROUP BY ALL
