SELECT unnest(['topic', 'store']) AS sink, {{day(coalesce(event_timestamp, read_at))}} AS store_day,
    raw_caller_number, raw_called_number, event_timestamp
FROM ({{legacy_calls}})
