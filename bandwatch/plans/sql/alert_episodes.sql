WITH flagged AS (
  SELECT *,
         (win_start <= lag(win_start) OVER series + INTERVAL 60 SECONDS) IS NOT TRUE AS is_onset
  FROM ${distinct_alerts}
  WINDOW series AS (PARTITION BY site, code ORDER BY win_start)
), numbered AS (
  SELECT *, sum(is_onset::INT) OVER (PARTITION BY site, code ORDER BY win_start) AS episode
  FROM flagged
)
SELECT site, code, min(win_start) AS episode_start,
       max(win_start) + INTERVAL 60 SECONDS AS episode_end, count(*) AS windows
FROM numbered
GROUP BY site, code, episode
