SELECT win_start, code,
       '{' || concat_ws(',',
         '"win_start":' || strftime(win_start, '"%Y-%m-%dT%H:%M:%S.%gZ"'),
         '"win_end":' || strftime(win_end, '"%Y-%m-%dT%H:%M:%S.%gZ"'),
         '"avg_temp":' || avg_temp,
         '"avg_hum":' || avg_hum,
         '"code":' || code,
         '"message":' || to_json(message)) || '}' AS record_value
FROM ${backfill_alerts}
