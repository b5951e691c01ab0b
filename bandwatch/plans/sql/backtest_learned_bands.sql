WITH windows AS (
  SELECT *, floor(start / 86400) = max(floor(start / 86400)) OVER () AS held_out
  FROM ${stored_windows}
  WHERE scope = 'building'
), lists AS (
  SELECT building_id, metric, count(*) AS n, list(mean ORDER BY mean) AS sorted
  FROM ${building_metric_means} JOIN windows USING (building_id, start)
  WHERE NOT held_out
  GROUP BY ALL
  HAVING n >= 50
), bands AS (
  SELECT building_id, unnest(if(metric = 'temperature', [1, 2], [3, 4])) AS code,
         floor(sorted[ceil(5 * n / 100)::BIGINT]) AS low,
         ceil(sorted[ceil(95 * n / 100)::BIGINT]) AS high
  FROM lists
), tried AS (
  SELECT building_id, code,
         [avg_temp > -101 AND avg_temp < low, avg_temp > high AND avg_temp < 101,
          avg_hum > -1 AND avg_hum < low, avg_hum > high AND avg_hum < 101][code] AS fires
  FROM bands JOIN windows USING (building_id)
  WHERE held_out
)
SELECT building_id, code, count(*) AS windows, count(*) FILTER (fires) AS alerts,
       count(*) FILTER (fires) / count(*) AS alert_share
FROM tried
GROUP BY building_id, code
