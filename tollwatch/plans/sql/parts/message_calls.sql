SELECT msg_offset, broker_time AS kafka_timestamp, {{json_call_fields(@1)}},
    j->>'op35' AS op35, j->>'xdrid' AS xdrid, j->>'event_type' AS event_type,
    {{time(j->>'event_timestamp'; Europe/Rome)}} AS event_timestamp,
    {{time(j->>'@timestamp'; Europe/Rome)}} AS ingest_timestamp
FROM (SELECT *, {{json_object(msg_value)}} AS j FROM call_messages)
WHERE j IS NOT NULL
