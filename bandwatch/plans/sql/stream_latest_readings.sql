SELECT DISTINCT ON (id)
       id, make_timestamp(second * 1000000) AS event_time, temperature, humidity,
       make_timestamp(arrived_us) AS arrived_at
FROM ${logged_readings}
WHERE id IS NOT NULL AND second IS NOT NULL
ORDER BY second DESC, arrived_us DESC, topic DESC, partition_no DESC, log_offset DESC
