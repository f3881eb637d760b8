WITH RECURSIVE ordered AS (
    SELECT xdrid, raw_caller_number, rule_name, event_time,
        row_number() OVER (PARTITION BY raw_caller_number, rule_name ORDER BY event_time, xdrid) AS n
    FROM call_alerts
    WHERE raw_caller_number IS NOT NULL AND event_time IS NOT NULL
), walk AS (
    -- Each alert in turn, under the id and time of the notification that stands for it.
    SELECT * FROM ordered WHERE n = 1
    UNION ALL
    SELECT if(o.event_time >= w.event_time + INTERVAL 60 MINUTE, o.xdrid, w.xdrid),
        o.raw_caller_number, o.rule_name,
        if(o.event_time >= w.event_time + INTERVAL 60 MINUTE, o.event_time, w.event_time), o.n
    FROM walk w
    JOIN ordered o ON o.raw_caller_number = w.raw_caller_number AND o.rule_name = w.rule_name
        AND o.n = w.n + 1
)
SELECT xdrid, raw_caller_number, rule_name, event_time, count(*) - 1 AS suppressed_count
FROM walk
GROUP BY ALL
