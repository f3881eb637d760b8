WITH terms AS (
    SELECT *,
        lead(deployed_at) OVER (PARTITION BY rule_name ORDER BY deployed_at, deployment_id) AS ended_at
    FROM rule_deployments JOIN detection_rules USING (rule_id)
    WHERE deployed_at IS NOT NULL
), each_alone AS (
    -- Under a name of its own, no deployed version is hidden by a later one.
    SELECT * REPLACE (deployment_id::VARCHAR AS rule_name), rule_name AS real_name FROM terms
), rules AS (
    SELECT * REPLACE (real_name AS rule_name) FROM ({{runnable_rules(each_alone)}})
), windows AS (
    SELECT * FROM ({{rule_windows(rules)}})
    WHERE window_start >= deployed_at AND coalesce(window_start < ended_at, true)
        AND window_end + INTERVAL 5 SECOND <= (SELECT max(event_timestamp) FROM call_records)
)
{{rule_alerts(windows)}}
