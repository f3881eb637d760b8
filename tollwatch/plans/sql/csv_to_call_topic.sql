SELECT xdrid AS msg_key, {{call_fields}}, 'call_record' AS event_type,
    read_at AS kafka_timestamp, read_at AS ingest_timestamp
FROM ({{csv_calls}})
