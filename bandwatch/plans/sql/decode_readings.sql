SELECT topic, partition_no, log_offset, id, temperature, humidity,
       make_timestamp(second * 1000000) AS event_time
FROM ${logged_readings}
