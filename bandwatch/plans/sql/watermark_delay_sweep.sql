WITH timed AS (
  SELECT second, floor(arrived_us / 5e6) AS slot, floor(second / 30) * 30 AS pane
  FROM ${logged_readings}
  WHERE second IS NOT NULL
), frontiers AS (
  SELECT slot,
         max(max(second)) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS frontier
  FROM timed
  GROUP BY slot
), fates AS (
  SELECT delay_seconds, second,
         ((pane + 30 <= frontier - delay_seconds) IS TRUE)::INT
           + ((pane + 60 <= frontier - delay_seconds) IS TRUE)::INT AS missed
  FROM (SELECT unnest([0, 10, 30, 60, 300, 3600]) AS delay_seconds)
  LEFT JOIN (timed JOIN frontiers USING (slot)) ON true
)
SELECT delay_seconds, count(second) FILTER (missed = 0) AS fully_counted,
       count(second) FILTER (missed = 1) AS partly_lost,
       count(second) FILTER (missed = 2) AS fully_lost
FROM fates
GROUP BY delay_seconds
