SELECT sensor_id, win_start, win_end, avg_temp, avg_hum, code, message
FROM ${stored_alerts}
WHERE scope = 'sensor'
