SELECT make_timestamp(earlier) AS gap_start, make_timestamp(later) AS gap_end,
       (later - earlier) / 1e6 AS gap_seconds
FROM (
  SELECT lag(epoch_us(event_time)) OVER (ORDER BY event_time) AS earlier,
         epoch_us(event_time) AS later
  FROM readings
)
WHERE later - earlier > 60000000
