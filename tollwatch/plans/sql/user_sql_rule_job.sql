WITH calls AS ({{message_calls(INTEGER)}})
SELECT {{group_alert('multiple'; raw_called_number; shared_target)}}
FROM ({{in_closed_windows(calls; event_timestamp; 3600)}}) c
WHERE raw_called_number IS NOT NULL
GROUP BY raw_called_number, window_start
HAVING count(DISTINCT c.raw_caller_number) > 3
