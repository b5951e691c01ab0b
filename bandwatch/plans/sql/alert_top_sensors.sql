WITH alerted AS (
  SELECT DISTINCT start, win_start, avg_temp FROM ${stored_alerts} WHERE scope = 'fleet' AND temp_hit
), pulls AS (
  SELECT win_start, sensor_id, count(*) AS n_readings,
         sum(temperature - avg_temp::DECIMAL(18, 2)) AS exact_pull
  FROM ${windowed_readings} JOIN alerted USING (start)
  WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL
  GROUP BY ALL
)
SELECT win_start,
       (row_number() OVER (PARTITION BY win_start ORDER BY abs(exact_pull) DESC, sensor_id))::INT
         AS place,
       sensor_id, n_readings, exact_pull::DOUBLE AS pull
FROM pulls
QUALIFY place <= 3
