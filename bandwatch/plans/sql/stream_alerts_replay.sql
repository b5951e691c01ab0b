SELECT if(schedule = 'early', 1, 2) AS run_no, win_start, win_end, avg_temp, avg_hum, code, message
FROM ${streamed_matches}
WHERE schedule IN ('early', 'backlog') AND is_current
