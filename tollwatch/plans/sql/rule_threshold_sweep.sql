WITH grid AS (
    SELECT *, unnest([3, 5, 10, 20, 50]) AS threshold
    FROM (SELECT unnest([1, 2, 5, 10, 30, 60]) AS window_minutes)
), windows AS (
    SELECT size, raw_caller_number, count(DISTINCT raw_called_number) AS numbers,
        count(*) AS calls, sum(val_euro) AS spend
    FROM (SELECT *, unnest([1, 2, 5, 10, 30, 60]) AS size FROM call_records)
    WHERE raw_caller_number IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY size, raw_caller_number, {{bucket(event_timestamp; size * 60)}}
)
SELECT window_minutes, threshold, count(size) AS alert_count,
    count(DISTINCT raw_caller_number) AS caller_count,
    coalesce(sum(calls), 0)::BIGINT AS call_count, coalesce(sum(spend), 0) AS val_euro
FROM grid LEFT JOIN windows ON size = window_minutes AND numbers > threshold
GROUP BY ALL
