SELECT win_start, win_end, avg_temp, avg_hum, n_readings
FROM ${streamed_windows}
WHERE schedule = 'daily' AND closed_by IS NOT NULL
