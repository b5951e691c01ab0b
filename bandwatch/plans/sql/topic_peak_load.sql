WITH minutes AS (
  SELECT topic, date_trunc('minute', make_timestamp(epoch_us(arrived_at))) AS minute, count(*) AS n,
         coalesce(sum(octet_length(record_key)), 0) + coalesce(sum(octet_length(record_value)), 0)
           AS size
  FROM (FROM sensor_records UNION ALL FROM alert_records)
  GROUP BY ALL
)
SELECT topic, minute::DATE AS arrival_date, sum(n)::BIGINT AS records, sum(size)::BIGINT AS bytes,
       count(*) AS active_minutes, first(minute ORDER BY n DESC, minute) AS peak_minute,
       max(n) AS peak_records
FROM minutes
GROUP BY ALL
