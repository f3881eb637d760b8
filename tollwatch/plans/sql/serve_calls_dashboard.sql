WITH stored AS (
    ({{stored_calls(call_records; ingest_timestamp)}})
    UNION ALL BY NAME
    SELECT 'legacy' AS xdrid, coalesce(event_timestamp, read_at) AS ingest_timestamp
    FROM ({{legacy_calls}})
), calls AS (
    SELECT *, {{bucket(ingest_timestamp; 600)}} AS bucket_start FROM stored
), summary AS (
    SELECT bucket_start, {{summary_columns}}
    FROM ({{shown_buckets(600)}}) LEFT JOIN calls USING (bucket_start)
    GROUP BY bucket_start
), named AS (
    UNPIVOT calls ON paese_destinazione, carrier_out, routing_dest INTO NAME panel VALUE group_value
), grid AS (
    SELECT *, unnest((SELECT list(bucket_start) FROM summary)) AS bucket_start
    FROM (SELECT DISTINCT panel, group_value FROM named)
)
SELECT 'summary' AS panel, bucket_start, 0 AS place, NULL::VARCHAR AS group_value, call_count,
    total_value, avg_value, total_duration, avg_duration
FROM summary
UNION ALL
SELECT 'value_and_duration', bucket_start, 0, NULL, NULL, total_value, NULL, total_duration, NULL
FROM summary
UNION ALL
SELECT panel, bucket_start,
    (row_number() OVER (
        PARTITION BY panel, bucket_start ORDER BY count(xdrid) DESC, group_value
    ))::INTEGER AS place,
    group_value, count(xdrid), coalesce(sum(val_euro), 0), NULL, NULL, NULL
FROM grid LEFT JOIN named USING (panel, bucket_start, group_value)
GROUP BY panel, bucket_start, group_value
QUALIFY place <= 10
