SELECT rule_name, count(*) AS alert_count, count(*) FILTER (c.xdrid IS NULL) AS no_call_count,
    count(c.xdrid) FILTER (
        a.raw_caller_number IS NOT DISTINCT FROM c.raw_caller_number
        AND a.raw_called_number IS NOT DISTINCT FROM c.raw_called_number
        AND a.duration IS NOT DISTINCT FROM c.duration
        AND a.event_time IS NOT DISTINCT FROM c.event_timestamp
    ) AS match_count,
    alert_count - no_call_count - match_count AS differ_count
FROM call_alerts a LEFT JOIN ({{latest_calls}}) c ON a.xdrid = c.xdrid
GROUP BY rule_name
