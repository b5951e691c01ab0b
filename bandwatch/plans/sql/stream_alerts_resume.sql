SELECT closed_by AS run_no, win_start, win_end, avg_temp, avg_hum, code, message
FROM ${streamed_matches}
WHERE schedule = 'split' AND is_current
