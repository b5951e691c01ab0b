SELECT site, win_start, code,
       first(avg_temp ORDER BY position) AS first_avg_temp,
       first(avg_hum ORDER BY position) AS first_avg_hum,
       last(avg_temp ORDER BY position) AS last_avg_temp,
       last(avg_hum ORDER BY position) AS last_avg_hum,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM (SELECT *, (arrived_at, partition_no, log_offset) AS position FROM ${listen_alert_feed})
WHERE route = 'output' AND win_start IS NOT NULL AND code IS NOT NULL
GROUP BY site, win_start, code
HAVING count(DISTINCT (avg_temp, avg_hum)) > 1
