SELECT raw_caller_number AS caller, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
    count(DISTINCT raw_called_number) AS distinct_called_count,
    coalesce(sum(val_euro), 0) AS val_euro, sum(duration)::BIGINT AS duration, max(xdrid) AS xdrid
FROM (
    SELECT *, {{bucket(event_timestamp; 120)}} - to_minutes(unnest([0, 2, 4, 6, 8])) AS window_start
    FROM call_records
    WHERE raw_caller_number IS NOT NULL
)
WHERE window_end <= (SELECT max(event_timestamp) FROM call_records) - INTERVAL 5 SECOND
GROUP BY caller, window_start
HAVING distinct_called_count > 10
