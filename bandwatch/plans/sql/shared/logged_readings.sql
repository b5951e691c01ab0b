-- Decoded sensor records. `second` is the event time, and `arrival_day` counts from the epoch.
WITH texts AS (
  SELECT *,
         trim(regexp_replace(key_text, '^"|"$', '', 'g'), E' \t\n\r') AS id_text,
         payload ->> 'event_time' AS time_text
  FROM ${sensor_payloads}
), numbers AS (
  SELECT *,
         CASE WHEN regexp_full_match(time_text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
              THEN trunc(TRY_CAST(time_text AS DOUBLE)) END AS whole_seconds
  FROM texts
)
SELECT record_key, record_value, topic, partition_no, log_offset, payload,
       epoch_us(arrived_at) AS arrived_us,
       floor(epoch_us(arrived_at) / 86400e6)::INT AS arrival_day,
       CASE WHEN regexp_full_match(id_text, '[+-]?\d+') THEN TRY_CAST(id_text AS INT) END AS id,
       CASE WHEN json_type(payload, 'temperature') LIKE '%BIGINT'
            THEN TRY_CAST(payload ->> 'temperature' AS INT) END AS temperature,
       CASE WHEN json_type(payload, 'humidity') LIKE '%BIGINT'
            THEN TRY_CAST(payload ->> 'humidity' AS INT) END AS humidity,
       CASE WHEN whole_seconds BETWEEN -62135596800 AND 253402300799
            THEN whole_seconds::BIGINT END AS second
FROM numbers
