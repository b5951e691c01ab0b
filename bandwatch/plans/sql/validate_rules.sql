WITH rules AS MATERIALIZED (
  SELECT *, row_number() OVER () AS row_no,
         CASE WHEN coalesce(temperature_min, temperature_max) IS NULL THEN 'unused'
              WHEN temperature_min < temperature_max THEN 'active'
              WHEN temperature_min >= temperature_max THEN 'empty'
              ELSE 'one_bound' END AS temperature_band,
         CASE WHEN coalesce(humidity_min, humidity_max) IS NULL THEN 'unused'
              WHEN humidity_min < humidity_max THEN 'active'
              WHEN humidity_min >= humidity_max THEN 'empty'
              ELSE 'one_bound' END AS humidity_band
  FROM ${typed_rules}
)
SELECT id AS rule_id, code, temperature_band, humidity_band,
       'active' IN (temperature_band, humidity_band) AS can_fire,
       EXISTS (FROM rules b WHERE b.row_no != a.row_no AND b.code = a.code) AS shared_code,
       (SELECT count(*)
        FROM rules b
        WHERE b.row_no != a.row_no AND (
          a.temperature_band = 'active' AND b.temperature_band = 'active'
          AND greatest(a.temperature_min, b.temperature_min)
            < least(a.temperature_max, b.temperature_max)
          OR a.humidity_band = 'active' AND b.humidity_band = 'active'
          AND greatest(a.humidity_min, b.humidity_min) < least(a.humidity_max, b.humidity_max))
       ) AS overlapping_rules
FROM rules a
