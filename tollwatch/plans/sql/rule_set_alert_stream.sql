SELECT {{row_alert(event_timestamp; simple_copy_rule)}} FROM call_records
UNION ALL ({{closed_burst_alerts(call_records; 600; 10; high_frequency_caller)}})
UNION ALL ({{closed_burst_alerts(call_records; 120; 3; top_callers)}})
