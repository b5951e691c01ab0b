WITH verdicts AS (
  SELECT code, win_start, bool_or(any_hit)::INT AS fires
  FROM ${window_rule_pairs}
  WHERE code IS NOT NULL
  GROUP BY ALL
), streaks AS (
  SELECT code, win_start, if(fires = 1, 'raised', 'cleared') AS transition
  FROM verdicts
  WINDOW series AS (PARTITION BY code ORDER BY win_start)
  QUALIFY fires = lag(fires) OVER series AND fires = lag(fires, 2) OVER series
)
FROM streaks
QUALIFY transition != lag(transition, 1, 'cleared') OVER (PARTITION BY code ORDER BY win_start)
