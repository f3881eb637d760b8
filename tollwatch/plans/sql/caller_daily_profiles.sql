WITH kept AS ({{latest_calls}})
SELECT raw_caller_number, {{day(event_timestamp)}} AS call_day, count(*) AS call_count,
    count(DISTINCT raw_called_number) AS distinct_called_count,
    count(DISTINCT paese_destinazione) AS country_count, coalesce(sum(val_euro), 0) AS total_value,
    coalesce(sum(duration), 0)::BIGINT AS total_duration,
    count(*) FILTER (duration BETWEEN 0 AND 5) AS short_count,
    count(*) FILTER (hour(timezone('Europe/Rome', event_timestamp)) < 6) AS night_count,
    max(window_numbers) AS peak_distinct_called
FROM (
    SELECT *, count(DISTINCT raw_called_number)
        OVER (PARTITION BY raw_caller_number, window_start) AS window_numbers
    FROM ({{windowed(kept; event_timestamp; 600)}})
    WHERE raw_caller_number IS NOT NULL
)
GROUP BY ALL
