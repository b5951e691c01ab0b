SELECT id, count(*) AS records, count(*) - count(temperature) AS null_temps,
       count(*) - count(humidity) AS null_hums, count(*) - count(second) AS null_times,
       count(*) FILTER (
         regexp_full_match((payload -> 'id')::VARCHAR, '-?\d+|"\d+"')
         AND TRY_CAST(payload ->> 'id' AS BIGINT) IS DISTINCT FROM id
       ) AS id_mismatches,
       median((arrived_us - second * 1000000) / 1e6) AS median_lag_seconds
FROM ${logged_readings}
WHERE id IS NOT NULL
GROUP BY id
