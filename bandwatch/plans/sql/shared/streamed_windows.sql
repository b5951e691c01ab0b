-- The windows that a stream closes, under each way of delivering the log:
--   backlog  all at once
--   daily    one arrival date at a time
--   split    everything before the last arrival date, then that date
--   early    only what arrived before the last arrival date
-- `closed_by` is the delivery that closes a window, and null while it is open.
WITH logged AS (
  SELECT *, arrival_day = max(arrival_day) OVER () AS on_last_day FROM ${logged_readings}
), delivered AS (
  SELECT schedule, second, temperature, humidity,
         CASE schedule WHEN 'daily' THEN arrival_day
                       WHEN 'split' THEN 1 + on_last_day::INT ELSE 1 END AS delivery
  FROM logged, (VALUES ('backlog'), ('daily'), ('split'), ('early')) AS schedules(schedule)
  WHERE second IS NOT NULL AND NOT (schedule = 'early' AND on_last_day)
), watermarks AS (
  SELECT schedule, delivery, max(second) - 10 AS watermark FROM delivered GROUP BY ALL
), placed AS (
  SELECT *, (floor(second / 30)::BIGINT - unnest([0, 1])) * 30 AS start FROM delivered
), closings AS (
  SELECT p.schedule, start, min(w.delivery) AS closed_by
  FROM (SELECT DISTINCT schedule, start FROM placed) p
  LEFT JOIN watermarks w ON w.schedule = p.schedule AND start + 60 <= watermark
  GROUP BY ALL
), sums AS (
  SELECT schedule, start, closed_by, count(*) AS n_readings,
         sum(temperature) AS st, count(temperature) AS nt, sum(humidity) AS sh, count(humidity) AS nh
  FROM placed JOIN closings USING (schedule, start)
  WHERE closed_by IS NULL OR delivery <= closed_by
  GROUP BY ALL
)
SELECT schedule, closed_by, n_readings,
       make_timestamp(start * 1000000) AS win_start,
       make_timestamp((start + 60) * 1000000) AS win_end,
       sign(st) * ((200 * abs(st) + nt) // (2 * nt)) / 100 AS avg_temp,
       sign(sh) * ((200 * abs(sh) + nh) // (2 * nh)) / 100 AS avg_hum
FROM sums
