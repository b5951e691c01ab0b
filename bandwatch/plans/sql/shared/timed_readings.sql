-- The readings that have a time, with its whole `second` since the epoch.
SELECT *, epoch_us(event_time) // 1000000 - (epoch_us(event_time) % 1000000 < 0)::INT AS second
FROM readings
WHERE event_time IS NOT NULL
