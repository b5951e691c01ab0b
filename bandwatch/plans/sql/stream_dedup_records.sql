SELECT DISTINCT ON (record_key, record_value)
       id, temperature, humidity, make_timestamp(second * 1000000) AS event_time
FROM ${logged_readings}
WHERE second IS NOT NULL
