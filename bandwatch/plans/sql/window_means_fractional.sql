WITH placed AS (
  SELECT temperature, humidity, (floor(second / 30)::BIGINT - unnest([0, 1])) * 30 AS start,
         CASE WHEN json_type(payload, 'temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN (payload ->> 'temperature')::DOUBLE END AS any_temp,
         CASE WHEN json_type(payload, 'humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN (payload ->> 'humidity')::DOUBLE END AS any_hum
  FROM ${logged_readings}
  WHERE second IS NOT NULL
)
SELECT make_timestamp(start * 1000000) AS win_start,
       make_timestamp((start + 60) * 1000000) AS win_end,
       avg(any_temp) AS avg_temp, avg(any_hum) AS avg_hum,
       count(any_temp) FILTER (temperature IS NULL) + count(any_hum) FILTER (humidity IS NULL)
         AS recovered
FROM placed
GROUP BY start
