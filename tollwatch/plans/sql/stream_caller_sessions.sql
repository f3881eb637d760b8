WITH pauses AS (
    SELECT *, epoch_ms(event_timestamp) - epoch_ms(
        lag(event_timestamp) OVER (PARTITION BY raw_caller_number ORDER BY event_timestamp)
    ) AS pause
    FROM call_records
    WHERE raw_caller_number IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 120000)
        OVER (PARTITION BY raw_caller_number ORDER BY event_timestamp) AS session_no
    FROM pauses
)
SELECT raw_caller_number, min(event_timestamp) AS first_call, max(event_timestamp) AS last_call,
    count(*) AS call_count, count(DISTINCT raw_called_number) AS distinct_called_count,
    sum(val_euro) AS val_euro
FROM numbered
GROUP BY raw_caller_number, session_no
HAVING distinct_called_count > 10
    AND last_call <= (SELECT max(event_timestamp) FROM call_records) - INTERVAL 125 SECOND
