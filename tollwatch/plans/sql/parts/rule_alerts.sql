SELECT rule_name, rule_version, group_value, window_start, window_end,
    CASE metric
        WHEN 'calls' THEN count(*)
        WHEN 'distinct_called' THEN count(DISTINCT raw_called_number)
        WHEN 'distinct_callers' THEN count(DISTINCT raw_caller_number)
        ELSE coalesce(sum(duration), 0) END::BIGINT AS metric_value
FROM @1
GROUP BY rule_name, rule_version, group_value, window_start, window_end, metric, threshold
HAVING metric_value > threshold
