SELECT route, count(win_start) AS alerts, count(DISTINCT win_start) AS windows,
       min(win_start) AS first_start, max(win_start) AS last_start
FROM (VALUES ('output'), ('temperature'), ('humidity')) AS routes(route)
LEFT JOIN ${stream_alerts_routed} ON topic = 'campus_' || route || '_alerts'
GROUP BY route
