WITH verdicts AS (
    SELECT raw_caller_number, arg_max(is_fraud, review_id) AS fraud,
        unnest([2, 10, 60]) AS window_minutes
    FROM caller_reviews
    WHERE is_fraud IS NOT NULL
    GROUP BY raw_caller_number
), windows AS (
    SELECT raw_caller_number, window_minutes, count(DISTINCT raw_called_number) AS numbers
    FROM (SELECT *, unnest([2, 10, 60]) AS window_minutes FROM call_records)
    WHERE event_timestamp IS NOT NULL
    GROUP BY raw_caller_number, window_minutes, {{bucket(event_timestamp; window_minutes * 60)}}
), peaks AS (
    SELECT raw_caller_number, window_minutes, fraud, coalesce(max(numbers), 0) AS peak
    FROM verdicts LEFT JOIN windows USING (raw_caller_number, window_minutes)
    GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(101))::INTEGER AS threshold
    FROM (SELECT unnest([2, 10, 60]) AS window_minutes)
), outcomes AS (
    SELECT window_minutes, threshold,
        count(*) FILTER (fraud AND peak > threshold) AS true_positives,
        count(*) FILTER (NOT fraud AND peak > threshold) AS false_positives,
        count(*) FILTER (fraud AND peak <= threshold) AS false_negatives
    FROM grid LEFT JOIN peaks USING (window_minutes)
    GROUP BY ALL
)
SELECT *, coalesce(
    2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0), 0
) AS f1_score
FROM outcomes
QUALIFY row_number() OVER (PARTITION BY window_minutes ORDER BY f1_score DESC, threshold DESC) = 1
