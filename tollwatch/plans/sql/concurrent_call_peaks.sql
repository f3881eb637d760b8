WITH changes AS (
    SELECT raw_caller_number, unnest([1, -1]) AS change,
        unnest([event_timestamp, event_timestamp + to_seconds(duration)]) AS instant
    FROM ({{latest_calls}})
    WHERE raw_caller_number IS NOT NULL AND event_timestamp IS NOT NULL AND duration > 0
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY raw_caller_number ORDER BY instant) AS active
    FROM changes
)
SELECT raw_caller_number, max(active)::BIGINT AS peak_calls,
    first(instant ORDER BY active DESC, instant) AS peak_time, count(*) // 2 AS call_count
FROM levels
GROUP BY raw_caller_number
HAVING peak_calls > 3
