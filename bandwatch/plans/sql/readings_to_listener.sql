WITH published AS (
  SELECT temperature, humidity, epoch_us(event_time) // 1000000 AS second
  FROM readings
  WHERE epoch_us(event_time) // 1000000 BETWEEN -62135596800 AND 253402300799
), sums AS (
  SELECT start,
         sum(temperature) AS st, count(temperature) AS nt, sum(humidity) AS sh, count(humidity) AS nh
  FROM (SELECT *, (floor(second / 30)::BIGINT - unnest([0, 1])) * 30 AS start FROM published)
  WHERE start + 60 <= (SELECT max(second) - 10 FROM published)
  GROUP BY start
), means AS (
  SELECT make_timestamp(start * 1000000) AS win_start,
         make_timestamp((start + 60) * 1000000) AS win_end,
         sign(st) * ((200 * abs(st) + nt) // (2 * nt)) / 100 AS avg_temp,
         sign(sh) * ((200 * abs(sh) + nh) // (2 * nh)) / 100 AS avg_hum,
         unnest(['output', 'temperature', 'humidity']) AS route
  FROM sums
)
SELECT route, win_start, win_end, avg_temp, avg_hum, code, message
FROM means
JOIN ${typed_rules}
  ON route != 'humidity' AND avg_temp > temperature_min AND avg_temp < temperature_max
  OR route != 'temperature' AND avg_hum > humidity_min AND avg_hum < humidity_max
