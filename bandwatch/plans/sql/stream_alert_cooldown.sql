WITH RECURSIVE alerts AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY site, code ORDER BY win_start) AS position
  FROM ${distinct_alerts}
), successors AS MATERIALIZED (
  SELECT a.site, a.code, a.win_start, b.win_start AS next_start,
         b.position - a.position - 1 AS suppressed
  FROM alerts a
  ASOF JOIN alerts b
    ON a.site = b.site AND a.code = b.code AND a.win_start + INTERVAL 300 SECONDS <= b.win_start
), notifications AS (
  SELECT site, code, win_start, 0::BIGINT AS suppressed_before FROM alerts WHERE position = 1
  UNION ALL
  SELECT site, code, next_start, suppressed
  FROM notifications JOIN successors USING (site, code, win_start)
)
FROM notifications
