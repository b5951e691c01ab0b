WITH offsets AS (
  SELECT log_name, topic, partition_no, log_offset, count(*) AS copies
  FROM (
    SELECT 'sensor_records' AS log_name, * FROM sensor_records
    UNION ALL
    SELECT 'alert_records', * FROM alert_records
  )
  GROUP BY ALL
), gaps AS (
  SELECT *, coalesce(log_offset - lag(log_offset) OVER in_partition - 1, 0) AS gap
  FROM offsets
  WINDOW in_partition AS (PARTITION BY log_name, topic, partition_no ORDER BY log_offset)
)
SELECT log_name, topic, partition_no, count(*) AS records, sum(copies - 1)::BIGINT AS repeated_rows,
       sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap,
       count(*) / sum(count(*)) OVER (PARTITION BY log_name, topic) AS load_share
FROM gaps
GROUP BY log_name, topic, partition_no
