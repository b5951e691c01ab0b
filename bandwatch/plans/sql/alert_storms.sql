WITH onsets AS (
  SELECT site, floor(epoch_us(episode_start) / 300e6)::BIGINT AS slot FROM ${alert_episodes}
)
SELECT make_timestamp(slot * 300000000) AS slot_start, count(DISTINCT site) AS sites,
       count(*) AS onsets, sites / (SELECT count(DISTINCT site) FROM onsets) AS site_share
FROM onsets
GROUP BY slot
HAVING sites >= 3 AND site_share >= 0.25
