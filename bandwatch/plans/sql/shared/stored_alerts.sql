-- Stored windows of every scope beside the typed rules that they match.
SELECT w.*, code, message, avg_temp > temperature_min AND avg_temp < temperature_max AS temp_hit
FROM ${stored_windows} w
JOIN ${typed_rules} r
  ON avg_temp > temperature_min AND avg_temp < temperature_max
  OR avg_hum > humidity_min AND avg_hum < humidity_max
