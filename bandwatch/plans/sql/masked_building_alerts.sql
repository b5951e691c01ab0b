WITH fired AS (
  SELECT DISTINCT scope, building_id, start, code FROM ${stored_alerts} WHERE code IS NOT NULL
)
SELECT b.building_id, b.code, count(*) AS fired_windows, count(*) - count(f.code) AS masked_windows
FROM fired b
LEFT JOIN fired f ON f.scope = 'fleet' AND f.start = b.start AND f.code = b.code
WHERE b.scope = 'building'
GROUP BY ALL
