SELECT store_day, paese_destinazione, carrier_out, routing_dest,
    if(store_day < DATE '2025-03-28', 'summary', 'live') AS tier, count(*) AS call_count,
    coalesce(sum(val_euro), 0) AS total_value, coalesce(sum(duration), 0)::BIGINT AS total_duration
FROM ({{stored_calls(call_records; ingest_timestamp)}})
GROUP BY ALL
