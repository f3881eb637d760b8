SELECT * FROM ({{stored_calls(call_records; ingest_timestamp)}})
WHERE ingest_timestamp
    BETWEEN TIMESTAMPTZ '2025-03-27 00:00:00+00' AND TIMESTAMPTZ '2025-03-28 23:59:59.999+00'
