-- The rule table with unused bounds as nulls.
SELECT id, code, message,
       nullif(humidity_min, -999) AS humidity_min, nullif(humidity_max, -999) AS humidity_max,
       nullif(temperature_min, -999) AS temperature_min,
       nullif(temperature_max, -999) AS temperature_max
FROM alert_rules
