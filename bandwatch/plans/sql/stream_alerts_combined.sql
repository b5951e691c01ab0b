SELECT win_start, win_end, avg_temp, avg_hum, code, message
FROM ${streamed_matches}
WHERE schedule = 'backlog' AND is_current
