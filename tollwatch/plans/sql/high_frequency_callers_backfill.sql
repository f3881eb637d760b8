SELECT {{group_alert(raw_caller_number; 'Multiple'; high_frequency_caller)}}
FROM ({{windowed(call_records; event_timestamp; 600)}}) c
GROUP BY raw_caller_number, window_start
HAVING count(DISTINCT c.raw_called_number) > 10
