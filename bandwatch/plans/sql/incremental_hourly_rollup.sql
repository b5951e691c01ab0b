WITH sums AS (
  SELECT id, floor(second / 3600)::BIGINT AS hour, count(*) AS n_readings,
         min(temperature) AS min_temp, max(temperature) AS max_temp,
         min(humidity) AS min_hum, max(humidity) AS max_hum,
         sum(temperature) AS st, count(temperature) AS nt, sum(humidity) AS sh, count(humidity) AS nh
  FROM ${logged_readings}
  WHERE id IS NOT NULL AND second IS NOT NULL
  GROUP BY ALL
)
SELECT id, make_timestamp(hour * 3600000000) AS hour_start, n_readings,
       min_temp, max_temp, sign(st) * ((200 * abs(st) + nt) // (2 * nt)) / 100 AS avg_temp,
       min_hum, max_hum, sign(sh) * ((200 * abs(sh) + nh) // (2 * nh)) / 100 AS avg_hum
FROM sums
