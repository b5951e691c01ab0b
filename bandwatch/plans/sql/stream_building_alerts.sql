SELECT building_id, win_start, win_end, avg_temp, avg_hum, code, message
FROM ${stored_alerts}
WHERE scope = 'building' AND epoch_us(win_end) <= (
  SELECT max(epoch_us(event_time)) - 10000000
  FROM readings JOIN sensors USING (sensor_id)
  WHERE sensors.building_id IS NOT NULL
)
