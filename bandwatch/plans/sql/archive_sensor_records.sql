SELECT make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date, topic, partition_no,
       count(*) AS records,
       sum(coalesce(octet_length(record_key), 0))::BIGINT AS key_bytes,
       sum(coalesce(octet_length(record_value), 0))::BIGINT AS value_bytes,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM sensor_records
GROUP BY ALL
