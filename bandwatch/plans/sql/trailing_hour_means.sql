WITH placed AS (
  SELECT temperature, humidity,
         (floor(second / 30)::BIGINT - unnest(range(120))) * 30 AS start
  FROM ${timed_readings}
), sums AS (
  SELECT start, count(*) AS n_readings,
         sum(temperature) AS st, count(temperature) AS nt, sum(humidity) AS sh, count(humidity) AS nh
  FROM placed
  GROUP BY start
)
SELECT make_timestamp(start * 1000000) AS win_start,
       make_timestamp((start + 3600) * 1000000) AS win_end,
       sign(st) * ((200 * abs(st) + nt) // (2 * nt)) / 100 AS avg_temp,
       sign(sh) * ((200 * abs(sh) + nh) // (2 * nh)) / 100 AS avg_hum,
       n_readings
FROM sums
