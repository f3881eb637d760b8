WITH calls AS (SELECT DISTINCT * FROM call_records WHERE raw_caller_number <> raw_called_number)
SELECT r.msg_offset AS ring_offset, b.msg_offset AS callback_offset,
    r.raw_caller_number AS suspect_number, r.raw_called_number AS victim_number,
    r.event_timestamp AS ring_time, b.event_timestamp AS callback_time, b.val_euro AS callback_value
FROM calls r
JOIN calls b
    ON b.raw_caller_number = r.raw_called_number AND b.raw_called_number = r.raw_caller_number
WHERE r.duration BETWEEN 0 AND 2
    AND b.event_timestamp > r.event_timestamp
    AND b.event_timestamp <= r.event_timestamp + INTERVAL 30 MINUTE
