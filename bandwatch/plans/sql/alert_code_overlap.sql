WITH alerts AS (
  SELECT *, count(*) OVER (PARTITION BY site, code) AS windows FROM ${distinct_alerts}
)
SELECT site, a.code AS code_a, b.code AS code_b, a.windows AS windows_a, b.windows AS windows_b,
       count(*) AS windows_both, count(*) / (a.windows + b.windows - count(*)) AS jaccard
FROM alerts a JOIN alerts b USING (site, win_start)
WHERE a.code < b.code
GROUP BY site, a.code, b.code, a.windows, b.windows
