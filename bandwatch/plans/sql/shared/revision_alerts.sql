-- Fleet-wide windows beside the rules of any revision that they match.
SELECT revision, win_start, win_end, avg_temp, avg_hum, code, message
FROM ${window_means}
JOIN ${load_rule_files}
  ON avg_temp > temperature_min AND avg_temp < temperature_max
  OR avg_hum > humidity_min AND avg_hum < humidity_max
