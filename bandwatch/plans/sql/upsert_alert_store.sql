SELECT site, route, win_start, code, win_end, avg_temp, avg_hum, message,
       min(arrived_at) OVER alert AS first_seen, max(arrived_at) OVER alert AS last_seen,
       count(*) OVER alert AS copies
FROM (SELECT DISTINCT * FROM ${listen_alert_feed})
WHERE win_start IS NOT NULL AND code IS NOT NULL
WINDOW alert AS (PARTITION BY site, route, win_start, code)
QUALIFY row_number() OVER (alert ORDER BY arrived_at DESC, partition_no DESC, log_offset DESC) = 1
