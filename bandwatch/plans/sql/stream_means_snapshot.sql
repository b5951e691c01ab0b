SELECT win_start, win_end, avg_temp, avg_hum
FROM ${streamed_windows}
WHERE schedule = 'backlog'
