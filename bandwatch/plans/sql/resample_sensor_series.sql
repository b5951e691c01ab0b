WITH instants AS (
  SELECT sensor_id, epoch_us(event_time) AS us, avg(temperature) AS value
  FROM readings
  WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND temperature IS NOT NULL
  GROUP BY ALL
), steps AS (
  SELECT *, lead(us) OVER series AS next_us, lead(value) OVER series AS next_value
  FROM instants
  WINDOW series AS (PARTITION BY sensor_id ORDER BY us)
), ticks AS (
  SELECT *, (floor(us / 10e6)::BIGINT + unnest(range(1, 8))) * 10000000 AS tick
  FROM steps
  WHERE next_us - us <= 60000000
)
SELECT sensor_id, make_timestamp(us) AS grid_time, value AS temperature, false AS interpolated
FROM instants
WHERE us % 10000000 = 0
UNION ALL
SELECT sensor_id, make_timestamp(tick), value + (next_value - value) * (tick - us) / (next_us - us), true
FROM ticks
WHERE tick < next_us
