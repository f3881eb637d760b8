SELECT {{group_alert(raw_caller_number; 'multiple'; @4)}}
FROM ({{in_closed_windows(@1; event_timestamp; @2)}}) c
GROUP BY raw_caller_number, window_start
HAVING count(DISTINCT c.raw_called_number) > @3
