SELECT * FROM ({{windowed(@1; event_timestamp; 600)}})
SEMI JOIN (
    SELECT raw_caller_number, window_start FROM ({{windowed(@1; event_timestamp; 600)}})
    GROUP BY ALL
    HAVING count(DISTINCT raw_called_number) > 10
) USING (raw_caller_number, window_start)
