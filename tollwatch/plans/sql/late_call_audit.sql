SELECT msg_offset, xdrid, raw_caller_number, carrier_in, event_timestamp, window_end,
    latest_before - INTERVAL 5 SECOND AS watermark_time
FROM ({{arrivals}})
WHERE window_end <= watermark_time
