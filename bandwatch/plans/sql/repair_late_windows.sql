SELECT win_start, if(o.n_readings IS NULL, 'insert', 'update') AS repair_kind,
       coalesce(o.n_readings, 0) AS old_readings, n.n_readings AS new_readings,
       o.avg_temp AS old_avg_temp, n.avg_temp AS new_avg_temp,
       o.avg_hum AS old_avg_hum, n.avg_hum AS new_avg_hum
FROM ${stream_window_means} n
LEFT JOIN ${stream_late_data} o USING (win_start)
WHERE old_readings != new_readings
