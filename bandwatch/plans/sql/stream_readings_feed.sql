SELECT make_timestamp(arrived_us)::DATE AS arrival_date, id, temperature, humidity,
       make_timestamp(second * 1000000) AS event_time
FROM ${logged_readings}
