WITH means AS (
  SELECT win_start, unnest(['temperature', 'humidity']) AS metric,
         unnest([avg_temp, avg_hum]) AS mean_value
  FROM ${window_means}
), bands AS (
  SELECT unnest(['temperature', 'humidity']) AS metric,
         unnest([temperature_min, humidity_min]) AS lo, unnest([temperature_max, humidity_max]) AS hi
  FROM ${typed_rules}
)
SELECT win_start, metric, mean_value,
       CASE WHEN count(lo) = 0 THEN 'no_bands'
            WHEN bool_or(mean_value IN (lo, hi)) THEN 'on_bound'
            WHEN mean_value < min(lo) THEN 'below_all'
            WHEN mean_value > max(hi) THEN 'above_all'
            ELSE 'between_bands' END AS place
FROM means LEFT JOIN (FROM bands WHERE lo < hi) USING (metric)
WHERE mean_value IS NOT NULL
GROUP BY win_start, metric, mean_value
HAVING bool_or(mean_value > lo AND mean_value < hi) IS NOT TRUE
