WITH alerts AS (
  SELECT DISTINCT site, route, code, win_start FROM ${listen_alert_feed} WHERE code IS NOT NULL
)
SELECT site, t.win_start AS temp_start, t.code AS temp_code,
       h.win_start AS hum_start, h.code AS hum_code
FROM alerts t JOIN alerts h USING (site)
WHERE t.route = 'temperature' AND h.route = 'humidity'
  AND abs(epoch_us(t.win_start) - epoch_us(h.win_start)) <= 60000000
