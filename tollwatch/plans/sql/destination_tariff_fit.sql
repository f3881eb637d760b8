WITH charged AS (
    SELECT selling_dest, val_euro, duration / 60 AS minutes
    FROM ({{latest_calls}})
    WHERE val_euro > 0 AND duration BETWEEN 1 AND 86400
), tariffs AS (
    SELECT selling_dest, count(*) AS call_count, regr_intercept(val_euro, minutes) AS setup_fee,
        regr_slope(val_euro, minutes) AS rate_per_minute
    FROM charged
    GROUP BY selling_dest
    HAVING call_count >= 10 AND count(DISTINCT minutes) > 1
)
SELECT tariffs.*, count(*) FILTER (
    abs(val_euro - setup_fee - rate_per_minute * minutes)
        > greatest(1, abs(setup_fee + rate_per_minute * minutes) / 2)
) AS misrated_count
FROM tariffs JOIN charged USING (selling_dest)
GROUP BY ALL
