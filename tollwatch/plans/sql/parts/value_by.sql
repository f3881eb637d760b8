WITH names AS (
    SELECT DISTINCT @1 FROM ({{stored_calls(call_records; ingest_timestamp)}}) WHERE @1 IS NOT NULL
), grid AS (
    SELECT @1, unnest((SELECT list(bucket_start) FROM ({{shown_buckets(3600)}}))) AS bucket_start
    FROM names
), calls AS (
    SELECT *, {{bucket(ingest_timestamp; 3600)}} AS bucket_start FROM ({{shown_calls}})
)
SELECT bucket_start,
    (row_number() OVER (PARTITION BY bucket_start ORDER BY count(xdrid) DESC, @1))::INTEGER AS place,
    @1, count(xdrid) AS call_count, coalesce(sum(val_euro), 0) AS total_value
FROM grid LEFT JOIN calls USING (bucket_start, @1)
GROUP BY bucket_start, @1
QUALIFY place <= 10
