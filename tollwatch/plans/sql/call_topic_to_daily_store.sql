WITH calls AS ({{message_calls(INTEGER)}})
SELECT store_day, msg_offset, {{call_fields}}, event_type, ingest_timestamp
FROM ({{stored_calls(calls; ingest_timestamp)}})
