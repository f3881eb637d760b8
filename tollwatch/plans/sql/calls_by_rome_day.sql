WITH calls AS (
    SELECT *, timezone('Europe/Rome', event_timestamp)::DATE AS local_day FROM ({{latest_calls}})
), days AS (
    SELECT unnest(generate_series(min(local_day), max(local_day), INTERVAL 1 DAY))::DATE AS local_day
    FROM calls
)
SELECT local_day, timezone('Europe/Rome', local_day::TIMESTAMP) AS day_start,
    ((epoch(timezone('Europe/Rome', (local_day + 1)::TIMESTAMP)) - epoch(day_start)) / 3600)::INTEGER
        AS day_hours,
    count(xdrid) AS call_count, coalesce(sum(val_euro), 0) AS total_value,
    coalesce(sum(duration), 0)::BIGINT AS total_duration
FROM days LEFT JOIN calls USING (local_day)
GROUP BY local_day
