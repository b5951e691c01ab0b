WITH kept AS (
  SELECT DISTINCT record_key, record_value, temperature, humidity, second
  FROM ${logged_readings}
  WHERE (second - 10) * 1000000 <= arrived_us AND id IS NOT NULL
    AND temperature BETWEEN -100 AND 100 AND humidity BETWEEN 20 AND 100
), sums AS (
  SELECT start, count(*) AS n, sum(temperature) AS st, sum(humidity) AS sh
  FROM (SELECT *, (floor(second / 30)::BIGINT - unnest([0, 1])) * 30 AS start FROM kept)
  WHERE start + 60 <= (SELECT max(second) - 10 FROM kept)
  GROUP BY start
), pairs AS (
  SELECT make_timestamp(start * 1000000) AS win_start,
         make_timestamp((start + 60) * 1000000) AS win_end,
         sign(st) * ((200 * abs(st) + n) // (2 * n)) / 100 AS avg_temp,
         (200 * sh + n) // (2 * n) / 100 AS avg_hum, code, message,
         avg_temp > temperature_min AND avg_temp < temperature_max AS temp_hit,
         avg_hum > humidity_min AND avg_hum < humidity_max AS hum_hit
  FROM sums, ${load_rule_files}
  WHERE revision = (SELECT max(revision) FROM rule_files)
)
SELECT 'campus_' || route || '_alerts' AS topic, win_start, win_end, avg_temp, avg_hum, code, message
FROM pairs, (VALUES ('output'), ('temperature'), ('humidity')) AS routes(route)
WHERE temp_hit AND route != 'humidity' OR hum_hit AND route != 'temperature'
