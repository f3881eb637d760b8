WITH members AS ({{burst_calls(call_records)}}),
openings AS (
    SELECT *, window_start > INTERVAL 70 MINUTE + lag(window_start) OVER (
        PARTITION BY raw_caller_number ORDER BY window_start
    ) AS opens
    FROM (SELECT DISTINCT raw_caller_number, window_start FROM members)
), numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY raw_caller_number ORDER BY window_start) AS case_no
    FROM openings
)
SELECT raw_caller_number, min(window_start) AS case_start, max(window_end) AS case_end,
    count(DISTINCT window_start) AS alert_count, count(*) AS call_count,
    count(DISTINCT raw_called_number) AS distinct_called_count, coalesce(sum(val_euro), 0) AS val_euro
FROM members JOIN numbered USING (raw_caller_number, window_start)
GROUP BY raw_caller_number, case_no
