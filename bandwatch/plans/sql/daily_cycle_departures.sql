WITH measured AS (
  SELECT sensor_id, event_time, 'temperature' AS metric, temperature AS value
  FROM reading_history WHERE temperature BETWEEN -100 AND 100
  UNION ALL
  SELECT sensor_id, event_time, 'humidity', humidity
  FROM reading_history WHERE humidity BETWEEN 20 AND 100
), hours AS (
  SELECT building_id, metric, floor(epoch_us(event_time) / 3600e6)::BIGINT AS hour,
         median(value) AS value
  FROM measured JOIN sensors USING (sensor_id)
  WHERE building_id IS NOT NULL AND event_time IS NOT NULL
  GROUP BY ALL
), departures AS (
  SELECT building_id, metric, own.hour, own.value - median(earlier.value) AS departure
  FROM hours own JOIN hours earlier USING (building_id, metric)
  WHERE own.hour - earlier.hour IN (24, 48, 72, 96, 120, 144, 168)
  GROUP BY building_id, metric, own.hour, own.value
  HAVING count(*) >= 4
), strays AS (
  SELECT *, if(departure > 0, 'above', 'below') AS direction,
         hour - row_number() OVER (PARTITION BY building_id, metric, departure > 0 ORDER BY hour)
           AS run
  FROM departures
  WHERE abs(departure) >= 5
)
SELECT building_id, metric, make_timestamp(min(hour) * 3600000000) AS run_start,
       make_timestamp((max(hour) + 1) * 3600000000) AS run_end, direction,
       arg_max(departure, abs(departure)) AS peak_departure
FROM strays
GROUP BY building_id, metric, direction, run
HAVING count(*) >= 3
