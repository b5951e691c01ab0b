WITH timed AS (
  SELECT id, second, least(second, floor(arrived_us / 1e6)::BIGINT) AS possible,
         floor(arrived_us / 5e6) AS slot, floor(second / 30) * 30 AS pane
  FROM ${logged_readings}
  WHERE second IS NOT NULL
), frontiers AS (
  SELECT slot,
         max(max({'second': second, 'named': id IS NOT NULL, 'id': id})) OVER earlier AS setter,
         max(max(possible)) OVER earlier AS fair
  FROM timed
  GROUP BY slot
  WINDOW earlier AS (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT setter.id AS id, count(*) AS readings_made_late, count(DISTINCT slot) AS batches,
       max(setter.second - fair) AS max_lead_seconds
FROM timed JOIN frontiers USING (slot)
WHERE pane + 30 > fair - 10 AND pane + 30 <= setter.second - 10
   OR pane + 60 > fair - 10 AND pane + 60 <= setter.second - 10
GROUP BY setter.id
