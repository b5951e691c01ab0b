SELECT site, win_start, code,
       if(bool_or(route = 'output'), 'missing_split', 'missing_combined') AS problem,
       bool_or(route = 'temperature') AS on_temperature, bool_or(route = 'humidity') AS on_humidity,
       min(arrived_at) AS first_seen
FROM ${listen_alert_feed}
WHERE win_start IS NOT NULL AND code IS NOT NULL
GROUP BY site, win_start, code
HAVING bool_and(route = 'output') OR bool_and(route != 'output')
