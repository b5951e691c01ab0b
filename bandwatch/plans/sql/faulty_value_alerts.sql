WITH sums AS (
  SELECT start,
         sum(temperature) FILTER (temperature BETWEEN -100 AND 100) AS st,
         count(*) FILTER (temperature BETWEEN -100 AND 100) AS nt,
         sum(humidity) FILTER (humidity BETWEEN 20 AND 100) AS sh,
         count(*) FILTER (humidity BETWEEN 20 AND 100) AS nh,
         count(temperature) + count(humidity) AS n_values
  FROM ${windowed_readings}
  GROUP BY start
), sound AS (
  SELECT start, n_values - nt - nh AS faulty_values,
         sign(st) * ((200 * abs(st) + nt) // (2 * nt)) / 100 AS sound_temp,
         sign(sh) * ((200 * abs(sh) + nh) // (2 * nh)) / 100 AS sound_hum
  FROM sums
), verdicts AS (
  SELECT win_start, code, faulty_values,
         bool_or(avg_temp > temperature_min AND avg_temp < temperature_max
              OR avg_hum > humidity_min AND avg_hum < humidity_max) IS TRUE AS fired,
         bool_or(sound_temp > temperature_min AND sound_temp < temperature_max
              OR sound_hum > humidity_min AND sound_hum < humidity_max) IS TRUE AS fires
  FROM ${stored_windows} JOIN sound USING (start), ${typed_rules}
  WHERE scope = 'fleet' AND code IS NOT NULL
  GROUP BY ALL
)
SELECT win_start, code, if(fires, 'missed', 'false_alarm') AS verdict, faulty_values
FROM verdicts
WHERE fired != fires
