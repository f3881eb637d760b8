SELECT *, max(event_timestamp) OVER (
    ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) AS latest_before
FROM (SELECT DISTINCT * FROM ({{windowed(call_records; event_timestamp; 600)}}))
