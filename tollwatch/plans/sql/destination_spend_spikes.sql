WITH hours AS (
    SELECT paese_destinazione, {{bucket(event_timestamp; 3600)}} AS hour_start,
        count(*) AS call_count, coalesce(sum(val_euro), 0)::DECIMAL(30, 4) AS spend
    FROM ({{latest_calls}})
    WHERE paese_destinazione IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, coalesce(sum(spend) OVER (
        PARTITION BY paese_destinazione ORDER BY epoch(hour_start)
        RANGE BETWEEN 86400 PRECEDING AND 3600 PRECEDING
    ), 0) AS prior_spend
    FROM hours
)
SELECT paese_destinazione, hour_start, call_count, spend::DOUBLE AS hour_value,
    prior_spend::DOUBLE AS prior_value
FROM compared
WHERE spend > 50 AND 4 * spend > prior_spend
