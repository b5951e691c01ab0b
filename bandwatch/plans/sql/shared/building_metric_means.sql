-- One row per building window and metric that has a mean.
SELECT *
FROM (
  SELECT building_id, start,
         unnest(['temperature', 'humidity']) AS metric, unnest([avg_temp, avg_hum]) AS mean
  FROM ${stored_windows}
  WHERE scope = 'building'
)
WHERE mean IS NOT NULL
