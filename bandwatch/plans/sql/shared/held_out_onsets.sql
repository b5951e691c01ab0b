-- The last day's quiet windows: their outcome, and their `distance` from the nearest band.
WITH means AS (
  SELECT *, (
    SELECT min(greatest(temperature_min - avg_temp, avg_temp - temperature_max))
    FROM ${typed_rules}
    WHERE temperature_min < temperature_max
  ) AS distance
  FROM ${plausible_building_temperatures}
)
SELECT w.building_id, make_timestamp(w.start * 1000000) AS win_start, w.avg_temp,
       (a.distance < 0) IS TRUE AS alerted_next, w.distance
FROM means w JOIN means a ON a.building_id = w.building_id AND a.start = w.start + 60
WHERE (w.distance < 0) IS NOT TRUE
QUALIFY floor(w.start / 86400) = max(floor(w.start / 86400)) OVER ()
