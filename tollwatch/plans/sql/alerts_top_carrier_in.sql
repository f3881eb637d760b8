WITH shown AS (SELECT * FROM call_alerts WHERE {{in_alert_range}})
{{top_five(shown; carrier_in)}}
