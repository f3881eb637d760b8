SELECT raw_caller_number, window_start, count(*) AS row_count, count(*) FILTER (kept) AS call_count,
    coalesce(sum(val_euro), 0) AS reported_value,
    coalesce(sum(val_euro) FILTER (kept), 0) AS true_value,
    coalesce(sum(duration), 0)::BIGINT AS reported_duration,
    coalesce(sum(duration) FILTER (kept), 0)::BIGINT AS true_duration
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY raw_caller_number, window_start, xdrid, if(xdrid IS NULL, msg_offset, 0)
        ORDER BY msg_offset DESC
    ) = 1 AS kept
    FROM ({{burst_calls(call_records)}})
)
GROUP BY ALL
HAVING row_count > call_count
