SELECT revision, code, count(win_start) AS alerts, count(DISTINCT win_start) AS windows,
       min(win_start) AS first_start, max(win_start) AS last_start
FROM (SELECT DISTINCT revision, code FROM ${load_rule_files} WHERE code IS NOT NULL)
LEFT JOIN ${revision_alerts} USING (revision, code)
GROUP BY ALL
