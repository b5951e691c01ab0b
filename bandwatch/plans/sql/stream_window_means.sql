SELECT win_start, win_end, avg_temp, avg_hum, n_readings
FROM ${streamed_windows}
WHERE schedule = 'backlog' AND closed_by IS NOT NULL
