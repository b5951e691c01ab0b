SELECT *
FROM ${revision_alerts} a
WHERE revision = (
  SELECT f.revision
  FROM rule_files f
  WHERE epoch_us(f.effective_from) <= epoch_us(a.win_end)
  ORDER BY f.effective_from DESC, f.revision DESC
  LIMIT 1
)
