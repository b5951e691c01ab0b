SELECT win_start::DATE AS alert_date, win_start, win_end, avg_temp, avg_hum, code, message
FROM ${stored_alerts}
WHERE scope = 'fleet'
