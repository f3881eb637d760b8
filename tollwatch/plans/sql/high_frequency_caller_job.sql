WITH calls AS ({{message_calls(INTEGER)}})
{{closed_burst_alerts(calls; 600; 10; high_frequency_caller)}}
