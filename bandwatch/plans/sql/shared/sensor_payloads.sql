-- Sensor records with their key as text, and their value as `payload` if it is a JSON object.
SELECT *, CASE WHEN try(json_type(value_text)) = 'OBJECT' THEN value_text END AS payload
FROM (
  SELECT *, try(decode(record_key)) AS key_text, try(decode(record_value)) AS value_text
  FROM sensor_records
)
