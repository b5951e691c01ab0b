WITH texts AS (
  SELECT *, try(decode(record_value)) AS value_text,
         regexp_extract(topic, '^(.*)_(output|temperature|humidity)_alerts$', ['site', 'route']) AS name
  FROM alert_records
), objects AS (
  SELECT *, CASE WHEN try(json_type(value_text)) = 'OBJECT' THEN value_text END AS payload,
         '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)' AS iso
  FROM texts
  WHERE name.route != ''
)
SELECT name.site AS site, name.route AS route, partition_no, log_offset,
       make_timestamp(epoch_us(arrived_at)) AS arrived_at,
       nullif(try(decode(record_key)), '') AS alert_key,
       CASE WHEN regexp_full_match(payload ->> 'win_start', iso)
            THEN make_timestamp(epoch_us(TRY_CAST(payload ->> 'win_start' AS TIMESTAMPTZ)))
       END AS win_start,
       CASE WHEN regexp_full_match(payload ->> 'win_end', iso)
            THEN make_timestamp(epoch_us(TRY_CAST(payload ->> 'win_end' AS TIMESTAMPTZ)))
       END AS win_end,
       CASE WHEN json_type(payload, 'avg_temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (payload ->> 'avg_temp')::DOUBLE END AS avg_temp,
       CASE WHEN json_type(payload, 'avg_hum') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (payload ->> 'avg_hum')::DOUBLE END AS avg_hum,
       CASE WHEN json_type(payload, 'code') LIKE '%BIGINT'
            THEN TRY_CAST(payload ->> 'code' AS INT) END AS code,
       CASE WHEN json_type(payload, 'message') = 'VARCHAR' THEN payload ->> 'message' END AS message
FROM objects
