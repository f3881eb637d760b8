WITH first_dials AS (
    SELECT * FROM ({{windowed(call_records; event_timestamp; 600)}})
    WHERE raw_caller_number IS NOT NULL AND raw_called_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY raw_caller_number, window_start, raw_called_number ORDER BY msg_offset
    ) = 1
)
SELECT raw_caller_number, window_start, msg_offset, xdrid, raw_called_number,
    kafka_timestamp AS detected_at
FROM first_dials
QUALIFY row_number() OVER (PARTITION BY raw_caller_number, window_start ORDER BY msg_offset) = 11
