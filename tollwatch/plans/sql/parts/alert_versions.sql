SELECT -9223372036854775807 AS msg_offset, * FROM call_alerts
UNION ALL BY NAME
SELECT * EXCLUDE (j, amount, violations) FROM ({{checked_alerts}}) WHERE len(violations) = 0
