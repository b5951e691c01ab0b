SELECT win_start, win_end, avg_temp, avg_hum, n_readings
FROM ${stored_windows}
WHERE scope = 'fleet'
