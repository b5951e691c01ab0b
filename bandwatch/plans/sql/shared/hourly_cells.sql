-- Each placed sensor's mean plausible temperature per hour since the epoch.
SELECT building_id, sensor_id, floor(second / 3600)::BIGINT AS hour, avg(temperature) AS value
FROM ${timed_readings} JOIN sensors USING (sensor_id)
WHERE temperature BETWEEN -100 AND 100 AND building_id IS NOT NULL
GROUP BY ALL
