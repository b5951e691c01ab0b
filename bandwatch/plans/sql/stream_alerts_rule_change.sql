SELECT revision, win_start, win_end, avg_temp, avg_hum, code, message
FROM ${streamed_matches}
WHERE schedule = 'split'
  AND if(closed_by = 1, revision = (SELECT min(revision) FROM rule_files), is_current)
