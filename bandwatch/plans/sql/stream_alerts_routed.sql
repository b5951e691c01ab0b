SELECT 'campus_output_alerts' AS topic, * FROM ${stream_alerts_combined}
UNION ALL
SELECT 'campus_temperature_alerts', * FROM ${stream_alerts_temperature}
UNION ALL
SELECT 'campus_humidity_alerts', * FROM ${stream_alerts_humidity}
