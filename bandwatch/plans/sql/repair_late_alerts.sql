WITH verdicts AS (
  SELECT win_start, code, new_readings - old_readings AS late_readings,
         bool_or(old_avg_temp > temperature_min AND old_avg_temp < temperature_max
              OR old_avg_hum > humidity_min AND old_avg_hum < humidity_max) IS TRUE AS fired,
         bool_or(new_avg_temp > temperature_min AND new_avg_temp < temperature_max
              OR new_avg_hum > humidity_min AND new_avg_hum < humidity_max) IS TRUE AS fires
  FROM ${repair_late_windows}, ${typed_rules}
  WHERE code IS NOT NULL
  GROUP BY ALL
)
SELECT win_start, code, if(fires, 'missed', 'false_alarm') AS verdict, late_readings
FROM verdicts
WHERE fired != fires
