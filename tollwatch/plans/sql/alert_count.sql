SELECT count(*) AS alert_count FROM call_alerts
