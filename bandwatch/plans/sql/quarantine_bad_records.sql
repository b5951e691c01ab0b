SELECT topic, partition_no, log_offset,
       CASE WHEN record_value IS NULL OR octet_length(record_value) = 0 THEN 'empty'
            WHEN payload IS NULL THEN 'malformed'
            WHEN second IS NULL THEN 'bad_time'
            WHEN (second - 10) * 1000000 > arrived_us THEN 'future_time'
            WHEN temperature IS NULL OR humidity IS NULL THEN 'bad_metric'
            WHEN temperature NOT BETWEEN -100 AND 100 OR humidity NOT BETWEEN 20 AND 100
              THEN 'out_of_range'
            WHEN id IS NULL THEN 'bad_key' END AS reason
FROM ${logged_readings}
WHERE reason IS NOT NULL
