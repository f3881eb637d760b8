WITH rules AS ({{runnable_rules(detection_rules)}}), windows AS ({{rule_windows(rules)}})
{{rule_alerts(windows)}}
