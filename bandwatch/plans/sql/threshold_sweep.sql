WITH thresholds AS (
  SELECT 'temperature' AS metric, unnest(range(-100, 101))::INT AS threshold
  UNION ALL
  SELECT 'humidity', unnest(range(20, 101))::INT
), means AS (
  FROM ${building_metric_means}
), steps AS (
  SELECT a.metric, a.mean, b.mean AS mean_before
  FROM means a
  LEFT JOIN means b ON b.building_id = a.building_id AND b.metric = a.metric AND b.start = a.start - 30
)
SELECT metric, threshold,
       count(*) FILTER (mean > threshold) AS windows_above,
       count(*) FILTER (mean < threshold) AS windows_below,
       count(*) FILTER (mean > threshold AND (mean_before > threshold) IS NOT TRUE) AS onsets_above
FROM thresholds LEFT JOIN steps USING (metric)
GROUP BY ALL
