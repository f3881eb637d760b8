SELECT bucket_start, {{summary_columns}}
FROM ({{shown_buckets(600)}})
LEFT JOIN ({{shown_calls}}) ON bucket_start = {{bucket(ingest_timestamp; 600)}}
GROUP BY bucket_start
