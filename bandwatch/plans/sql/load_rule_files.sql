WITH lines AS (
  SELECT revision,
         unnest(list_filter(regexp_split_to_array(csv_text, '\r?\n'),
                            lambda line: regexp_matches(line, '\S'))[2:]) AS line
  FROM rule_files
), texts AS (
  SELECT revision,
         list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
         ) AS fields
  FROM lines
), numbers AS (
  SELECT *,
         list_transform(
           fields, lambda field: if(regexp_full_match(field, '[+-]?\d+'), TRY_CAST(field AS INT), NULL)
         ) AS n
  FROM texts
)
SELECT revision, n[1] AS id,
       nullif(n[2], -999) AS humidity_min, nullif(n[3], -999) AS humidity_max,
       nullif(n[4], -999) AS temperature_min, nullif(n[5], -999) AS temperature_max,
       n[6] AS code, fields[7] AS message
FROM numbers
