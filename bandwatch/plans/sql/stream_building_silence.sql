WITH credible AS (
  SELECT sensor_id, epoch_us(event_time) AS us FROM readings WHERE epoch(event_time) >= 946684800
), heard AS (
  SELECT building_id, us, 1 AS n FROM credible JOIN sensors USING (sensor_id)
  WHERE building_id IS NOT NULL
), watched AS (
  SELECT building_id,
         min(greatest(epoch_us(installed_at), (SELECT min(us) // 1000000 * 1000000 FROM credible))), 0
  FROM sensors WHERE building_id IS NOT NULL GROUP BY building_id
), lasts AS (
  SELECT building_id, us, sum(sum(n)) OVER series AS so_far
  FROM (FROM heard UNION ALL FROM watched)
  GROUP BY building_id, us
  WINDOW series AS (PARTITION BY building_id ORDER BY us)
  QUALIFY (lead(us) OVER series - us <= 600000000) IS NOT TRUE
), counted AS (
  SELECT *, so_far - lag(so_far, 1, 0) OVER (PARTITION BY building_id ORDER BY us) AS n FROM lasts
)
SELECT building_id, if(n > 0, make_timestamp(us), NULL) AS last_heard,
       make_timestamp(us + 600000000) AS alarm_at, n::BIGINT AS readings_before
FROM counted
WHERE us + 600000000 <= (SELECT floor(max(us) / 1000)::BIGINT * 1000 - 10000000 FROM heard)
