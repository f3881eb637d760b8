WITH kept AS (
    SELECT * FROM ({{in_closed_windows(call_records; event_timestamp; 600)}})
    QUALIFY row_number() OVER (
        PARTITION BY xdrid, event_timestamp, if(xdrid IS NULL, msg_offset, 0) ORDER BY msg_offset
    ) = 1
)
{{window_volume(kept; 10)}}
