WITH lists AS (
  SELECT building_id, metric, count(*) AS n, list(mean ORDER BY mean) AS sorted
  FROM ${building_metric_means}
  GROUP BY ALL
  HAVING n >= 50
), normal AS (
  SELECT building_id, metric, floor(sorted[ceil(5 * n / 100)::BIGINT])::INT AS low,
         ceil(sorted[ceil(95 * n / 100)::BIGINT])::INT AS high
  FROM lists
), kinds(metric, code, message) AS (
  VALUES ('temperature', 1, 'Colder than usual for this building'),
         ('temperature', 2, 'Warmer than usual for this building'),
         ('humidity', 3, 'Drier than usual for this building'),
         ('humidity', 4, 'Damper than usual for this building')
)
SELECT building_id, code,
       [-999, -999, -1, high][code] AS humidity_min, [-999, -999, low, 101][code] AS humidity_max,
       [-101, high, -999, -999][code] AS temperature_min,
       [low, 101, -999, -999][code] AS temperature_max, message
FROM normal JOIN kinds USING (metric)
