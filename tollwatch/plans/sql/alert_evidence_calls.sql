SELECT raw_caller_number, window_start, max(xdrid) OVER burst AS alert_xdrid,
    row_number() OVER dialling AS call_no,
    count(DISTINCT raw_called_number) OVER dialling AS distinct_so_far,
    msg_offset, xdrid, raw_called_number, event_timestamp, val_euro
FROM (SELECT DISTINCT * FROM ({{burst_calls(call_records)}}))
WINDOW burst AS (PARTITION BY raw_caller_number, window_start),
    dialling AS (PARTITION BY raw_caller_number, window_start ORDER BY event_timestamp, msg_offset)
