SELECT raw_caller_number, window_start, window_start + INTERVAL 2 MINUTE AS window_end,
    count(DISTINCT raw_called_number) AS distinct_called_count, count(*) AS call_count,
    sum(val_euro) AS val_euro, sum(duration)::BIGINT AS duration, max(xdrid) AS xdrid
FROM (
    SELECT *, {{bucket(event_timestamp; 60)}} - to_minutes(unnest([0, 1])) AS window_start
    FROM call_records
    WHERE raw_caller_number IS NOT NULL AND event_timestamp IS NOT NULL
)
GROUP BY raw_caller_number, window_start
HAVING distinct_called_count > 3
