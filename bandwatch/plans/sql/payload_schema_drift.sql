WITH fields AS (
  SELECT make_timestamp(epoch_us(arrived_at)) AS arrived, payload,
         unnest(list_distinct(json_keys(payload))) AS field_name
  FROM ${sensor_payloads}
), kinds AS (
  SELECT *, lower(json_type(payload, '/' || field_name)) AS kind FROM fields
)
SELECT arrived::DATE AS arrival_date, field_name,
       CASE WHEN kind = 'varchar' THEN 'string'
            WHEN regexp_full_match(payload ->> ('/' || field_name), '-?\d+') THEN 'integer'
            WHEN kind = 'double' THEN 'fraction' ELSE kind END AS json_kind,
       count(*) AS records, min(arrived) AS first_seen
FROM kinds
GROUP BY ALL
