WITH fired AS (
  SELECT revision, win_start, code, avg_temp, avg_hum FROM ${revision_alerts} WHERE code IS NOT NULL
), by_new AS (
  SELECT * EXCLUDE (revision) FROM fired WHERE revision = (SELECT max(revision) FROM rule_files)
), by_old AS (
  SELECT * EXCLUDE (revision)
  FROM fired
  WHERE revision = (SELECT revision FROM rule_files ORDER BY revision DESC LIMIT 1 OFFSET 1)
)
SELECT win_start, code, 'added' AS change_kind, avg_temp, avg_hum
FROM (FROM by_new EXCEPT FROM by_old)
UNION ALL
SELECT win_start, code, 'removed', avg_temp, avg_hum
FROM (FROM by_old EXCEPT FROM by_new)
