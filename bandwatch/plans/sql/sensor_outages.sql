WITH steps AS (
  SELECT sensor_id, epoch_us(event_time) AS later,
         lag(epoch_us(event_time)) OVER (PARTITION BY sensor_id ORDER BY event_time) AS earlier
  FROM readings
  WHERE sensor_id IS NOT NULL AND epoch(event_time) >= 946684800
)
SELECT sensor_id, make_timestamp(earlier) AS gap_start, make_timestamp(later) AS gap_end,
       (later - earlier) / 1e6 AS gap_seconds
FROM steps
WHERE later - earlier > 12 * 3600000000
