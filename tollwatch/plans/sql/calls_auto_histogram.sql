WITH calls AS (
    SELECT *, epoch_ms(event_timestamp) / 60000.0 AS minutes FROM ({{latest_calls}})
), widths AS (
    SELECT min(minutes) AS earliest, max(minutes) AS latest,
        unnest([1, 5, 10, 30, 60, 180, 360, 720, 1440, 10080, 43200]) AS width
    FROM calls
), chosen AS (
    SELECT width, floor(earliest / width)::BIGINT AS low, floor(latest / width)::BIGINT AS high
    FROM widths
    WHERE high - low < 1000 OR width = 43200
    ORDER BY width
    LIMIT 1
)
SELECT to_timestamp(bucket * width * 60) AS bucket_start, width AS interval_minutes,
    count(xdrid) AS call_count, coalesce(sum(val_euro), 0) AS total_value
FROM (SELECT width, unnest(generate_series(low, high)) AS bucket FROM chosen)
LEFT JOIN (SELECT *, floor(minutes / (SELECT width FROM chosen)) AS bucket FROM calls) USING (bucket)
GROUP BY bucket, width
