WITH verdicts AS (
    SELECT raw_caller_number, arg_max(is_fraud, review_id) AS fraud
    FROM caller_reviews
    WHERE is_fraud IS NOT NULL
    GROUP BY raw_caller_number
)
SELECT rule_name, count(DISTINCT raw_caller_number) AS flagged_callers,
    count(DISTINCT raw_caller_number) FILTER (fraud IS NOT NULL) AS judged_callers,
    count(DISTINCT raw_caller_number) FILTER (fraud) AS confirmed_callers,
    confirmed_callers / nullif(judged_callers, 0) AS "precision",
    confirmed_callers / nullif((SELECT count(*) FROM verdicts WHERE fraud), 0) AS recall
FROM call_alerts LEFT JOIN verdicts USING (raw_caller_number)
WHERE raw_caller_number IS NOT NULL
GROUP BY rule_name
