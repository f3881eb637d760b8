SELECT old_rule, new_rule, count(*) AS overwrite_count, count(DISTINCT xdrid) AS id_count
FROM (
    SELECT xdrid, rule_name AS new_rule,
        lag(rule_name) OVER (PARTITION BY xdrid ORDER BY msg_offset) AS old_rule
    FROM ({{alert_versions}})
)
WHERE old_rule IS NOT NULL
GROUP BY ALL
