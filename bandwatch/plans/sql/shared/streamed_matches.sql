-- Closed windows beside the rules of any revision that they match.
SELECT w.*, revision, code, message,
       revision = (SELECT max(revision) FROM rule_files) AS is_current,
       avg_temp > temperature_min AND avg_temp < temperature_max AS temp_hit,
       avg_hum > humidity_min AND avg_hum < humidity_max AS hum_hit
FROM ${streamed_windows} w
JOIN ${load_rule_files} r
  ON avg_temp > temperature_min AND avg_temp < temperature_max
  OR avg_hum > humidity_min AND avg_hum < humidity_max
WHERE closed_by IS NOT NULL
