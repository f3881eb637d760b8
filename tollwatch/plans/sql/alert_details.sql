SELECT * FROM call_alerts
WHERE {{in_alert_range}} AND carrier_in = 'Brivolink'
ORDER BY event_time DESC, xdrid
LIMIT 100
