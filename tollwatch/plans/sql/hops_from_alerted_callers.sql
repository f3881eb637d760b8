WITH RECURSIVE edges AS ({{call_edges}}),
reached(phone_number, hops, nearest_source) USING KEY (phone_number) AS (
    SELECT DISTINCT a, 0, a FROM edges WHERE a IN (SELECT raw_caller_number FROM call_alerts)
    UNION ALL
    SELECT b, min(hops) + 1, min(nearest_source)
    FROM reached JOIN edges ON a = phone_number
    WHERE b NOT IN (SELECT phone_number FROM recurring.reached)
    GROUP BY b
)
SELECT * FROM reached
