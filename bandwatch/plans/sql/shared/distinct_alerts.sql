-- The distinct alerts on the combined topics.
SELECT DISTINCT site, code, win_start
FROM ${listen_alert_feed}
WHERE route = 'output' AND code IS NOT NULL AND win_start IS NOT NULL
