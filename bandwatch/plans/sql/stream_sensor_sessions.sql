WITH flagged AS MATERIALIZED (
  SELECT id, second, temperature, humidity,
         (second - lag(second) OVER (PARTITION BY id ORDER BY second) <= 30) IS NOT TRUE AS opens
  FROM ${logged_readings}
  WHERE id IS NOT NULL AND second IS NOT NULL
), sums AS (
  SELECT id, min(second) AS began, max(second) + 30 AS ended, count(*) AS n_readings,
         sum(temperature) AS st, count(temperature) AS nt, sum(humidity) AS sh, count(humidity) AS nh
  FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY second) AS session FROM flagged)
  GROUP BY id, session
)
SELECT id, make_timestamp(began * 1000000) AS session_start,
       make_timestamp(ended * 1000000) AS session_end, n_readings,
       sign(st) * ((200 * abs(st) + nt) // (2 * nt)) / 100 AS avg_temp,
       sign(sh) * ((200 * abs(sh) + nh) // (2 * nh)) / 100 AS avg_hum
FROM sums
WHERE ended <= (SELECT max(second) - 10 FROM flagged)
