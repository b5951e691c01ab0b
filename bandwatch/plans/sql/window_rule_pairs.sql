SELECT win_start, avg_temp, avg_hum, id AS rule_id, code,
       (avg_temp > temperature_min AND avg_temp < temperature_max) IS TRUE AS temp_hit,
       (avg_hum > humidity_min AND avg_hum < humidity_max) IS TRUE AS hum_hit,
       temp_hit OR hum_hit AS any_hit
FROM ${window_means}, ${typed_rules}
