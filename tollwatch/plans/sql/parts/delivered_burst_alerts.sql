SELECT {{group_alert(raw_caller_number; 'multiple'; @1)}}
FROM ({{windowed(delivered; event_timestamp; @2)}}) c
WHERE (met IS NULL OR window_end > met)
    AND window_end + INTERVAL 5 SECOND <= (SELECT max(event_timestamp) FROM call_records)
GROUP BY raw_caller_number, window_start
HAVING count(DISTINCT c.raw_called_number) > @3
