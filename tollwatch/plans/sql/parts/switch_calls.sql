SELECT file_name, {{json_call_fields(INTEGER)}}, coalesce(j->>'op35', '') AS op35,
    {{time(j->>'timestamp'; Europe/Rome)}} AS event_timestamp, j->>'xdr_id' AS xdrid
FROM (SELECT *, {{json_object(record_json)}} AS j FROM wide_records)
WHERE j IS NOT NULL
