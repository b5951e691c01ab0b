SELECT CASE grouping(alert_date, site, code)
         WHEN 0 THEN 'code' WHEN 1 THEN 'site' WHEN 3 THEN 'date' ELSE 'total' END AS grain,
       alert_date, site, code, count(*) AS alerts,
       count(DISTINCT (site, win_start)) AS alerted_windows
FROM (SELECT *, win_start::DATE AS alert_date FROM ${distinct_alerts})
GROUP BY ROLLUP (alert_date, site, code)
HAVING count(*) > 0
