WITH points AS (
  SELECT DISTINCT sensor_id, make_timestamp(epoch_us(event_time)) AS event_time, temperature
  FROM readings
  WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND temperature IS NOT NULL
), steps AS (
  SELECT *, lag(event_time) OVER series AS previous_time,
         lag(temperature) OVER series AS previous_temperature
  FROM points
  WINDOW series AS (PARTITION BY sensor_id ORDER BY event_time, temperature)
)
SELECT *, temperature::BIGINT - previous_temperature AS jump
FROM steps
WHERE abs(jump) >= 20 AND event_time <= previous_time + INTERVAL 10 SECONDS
