WITH calls AS (
    SELECT *, 'csv' AS feed FROM ({{csv_calls}})
    UNION ALL BY NAME SELECT *, 'legacy' AS feed FROM ({{legacy_calls}})
    UNION ALL BY NAME SELECT *, 'wide' AS feed FROM ({{switch_calls}})
)
SELECT raw_caller_number, window_start, count(DISTINCT raw_called_number) AS distinct_called_count,
    count(*) FILTER (feed = 'csv') AS csv_calls, count(*) FILTER (feed = 'legacy') AS legacy_calls,
    count(*) FILTER (feed = 'wide') AS wide_calls
FROM ({{windowed(calls; event_timestamp; 600)}})
WHERE raw_caller_number IS NOT NULL
GROUP BY ALL
HAVING distinct_called_count > 10
