WITH means AS (
  FROM ${plausible_building_temperatures}
), examples AS (
  SELECT w.building_id, w.start, w.avg_temp AS x, b.avg_temp AS z, a.avg_temp AS y,
         floor(w.start / 86400) = max(floor(w.start / 86400)) OVER () AS held_out
  FROM means w
  JOIN means b ON b.building_id = w.building_id AND b.start = w.start - 60
  JOIN means a ON a.building_id = w.building_id AND a.start = w.start + 60
), moments AS (
  SELECT avg(x) AS mx, avg(z) AS mz, avg(y) AS my, var_pop(x) AS xx, var_pop(z) AS zz,
         covar_pop(x, z) AS xz, covar_pop(x, y) AS xy, covar_pop(z, y) AS zy
  FROM examples
  WHERE NOT held_out
)
SELECT building_id, make_timestamp(start * 1000000) AS win_start, x AS avg_temp, y AS actual_next,
       CASE WHEN xx * zz - xz * xz > 1e-12 * xx * zz
            THEN my + ((xy * zz - zy * xz) * (x - mx) + (zy * xx - xy * xz) * (z - mz))
                      / (xx * zz - xz * xz)
            ELSE x END AS predicted_next
FROM examples, moments
WHERE held_out
