SELECT win_start, win_end, avg_temp, avg_hum, code, message
FROM ${stored_alerts}
WHERE scope = 'fleet'
  AND epoch_us(win_end) <= (SELECT max(epoch_us(event_time)) - 10000000 FROM readings)
