SELECT msg_offset, msg_key, msg_value, broker_time,
    CASE WHEN msg_value IS NULL THEN 'no_value'
         WHEN j IS NULL THEN 'malformed'
         WHEN (j->>'event_timestamp') IS NULL THEN 'missing_time'
         WHEN {{time(j->>'event_timestamp'; Europe/Rome)}} IS NULL THEN 'bad_time' END AS reason
FROM (SELECT *, {{json_object(msg_value)}} AS j FROM call_messages)
WHERE reason IS NOT NULL
