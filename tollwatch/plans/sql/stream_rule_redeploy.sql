WITH days AS (
    SELECT list(DISTINCT {{day(kafka_timestamp)}}).list_sort() AS d FROM call_records
), redeploy AS (
    SELECT timezone('UTC', d[len(d) // 2 + 1]::TIMESTAMP) AS moment FROM days
), first_versions AS (
    SELECT * FROM detection_rules WHERE rule_version = 1
), old_rules AS ({{runnable_rules(first_versions)}}),
new_rules AS ({{runnable_rules(detection_rules)}}),
rules AS (
    SELECT *, rule_id IN (SELECT rule_id FROM old_rules) AS is_old,
        rule_id IN (SELECT rule_id FROM new_rules) AS is_new, (SELECT moment FROM redeploy) AS moment
    FROM (SELECT * FROM old_rules UNION SELECT * FROM new_rules)
), windows AS (
    SELECT * FROM ({{rule_windows(rules)}})
    WHERE epoch(window_start) >= 0 AND if(window_start < moment, is_old, is_new)
        -- Calls delivered before the redeployment meet the old rules; later ones may come too late.
        AND if(kafka_timestamp < moment, is_old, coalesce(window_end + INTERVAL 5 SECOND > (
            SELECT max(event_timestamp) FROM call_records
            WHERE kafka_timestamp < (SELECT moment FROM redeploy)
        ), true))
        AND window_end + INTERVAL 5 SECOND <= (SELECT max(event_timestamp) FROM call_records)
)
{{rule_alerts(windows)}}
