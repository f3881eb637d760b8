WITH alerts AS (
    SELECT max(carrier_in) AS carrier_in
    FROM ({{windowed(call_records; event_timestamp; 600)}})
    GROUP BY raw_caller_number, window_start
    HAVING count(DISTINCT raw_called_number) > 10
)
{{top_five(alerts; carrier_in)}}
