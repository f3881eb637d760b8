WITH spans AS (
    SELECT raw_caller_number, span_start, count(DISTINCT raw_called_number) AS numbers
    FROM (
        SELECT *, {{bucket(event_timestamp; 60)}} - to_minutes(unnest(range(10))) AS span_start
        FROM call_records
        WHERE raw_caller_number IS NOT NULL AND event_timestamp IS NOT NULL
    )
    GROUP BY ALL
), best AS (
    SELECT *, {{bucket(span_start; 600)}} + INTERVAL 10 MINUTE AS boundary_time
    FROM spans
    WHERE numbers > 10 AND epoch_ms(span_start) % 600000 <> 0
    QUALIFY row_number() OVER (
        PARTITION BY raw_caller_number, boundary_time ORDER BY numbers DESC, span_start
    ) = 1
)
SELECT best.raw_caller_number, boundary_time, coalesce(b.numbers, 0) AS before_count,
    coalesce(a.numbers, 0) AS after_count, best.span_start AS best_start, best.numbers AS best_count
FROM best
LEFT JOIN spans b ON b.raw_caller_number = best.raw_caller_number
    AND b.span_start = boundary_time - INTERVAL 10 MINUTE
LEFT JOIN spans a ON a.raw_caller_number = best.raw_caller_number AND a.span_start = boundary_time
WHERE before_count <= 10 AND after_count <= 10
