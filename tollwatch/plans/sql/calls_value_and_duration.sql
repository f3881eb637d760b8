SELECT bucket_start, coalesce(sum(val_euro), 0) AS total_value,
    coalesce(sum(duration), 0)::BIGINT AS total_duration
FROM ({{shown_buckets(60)}})
LEFT JOIN ({{shown_calls}}) ON bucket_start = {{bucket(ingest_timestamp; 60)}}
GROUP BY bucket_start
