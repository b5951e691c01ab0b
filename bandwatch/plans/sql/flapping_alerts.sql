WITH loads AS (
  SELECT site, code, episode_start,
         count(*) OVER (PARTITION BY site, code ORDER BY epoch_us(episode_start)
                        RANGE 1799999999 PRECEDING) AS recent
  FROM ${alert_episodes}
)
SELECT site, code, count(*) AS onsets, max(recent) AS peak_load,
       first(episode_start ORDER BY recent DESC, episode_start) AS peak_at
FROM loads
GROUP BY site, code
HAVING peak_load >= 5
