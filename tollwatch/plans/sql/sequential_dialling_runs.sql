WITH dials AS (
    SELECT DISTINCT raw_caller_number, event_timestamp AS t, raw_called_number AS number
    FROM call_records
    WHERE raw_caller_number IS NOT NULL AND t IS NOT NULL AND regexp_full_match(number, '[0-9]{1,18}')
), steps AS (
    SELECT *, length(number) = length(lag(number) OVER w)
        AND number::BIGINT = (lag(number) OVER w)::BIGINT + 1
        AND t <= lag(t) OVER w + INTERVAL 10 MINUTE AS continues
    FROM dials
    WINDOW w AS (PARTITION BY raw_caller_number ORDER BY t, number)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues)
        OVER (PARTITION BY raw_caller_number ORDER BY t, number) AS run_no
    FROM steps
)
SELECT raw_caller_number, min(t) AS first_call, max(t) AS last_call, min(number) AS first_number,
    max(number) AS last_number, count(*) AS run_length
FROM numbered
GROUP BY raw_caller_number, run_no
HAVING run_length >= 5
