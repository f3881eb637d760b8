WITH judged AS (
    SELECT *, coalesce(window_end + to_seconds(delay_seconds) <= latest_before, false) AS dropped
    FROM (SELECT *, unnest([0, 5, 30, 120, 600, 3600, 86400]) AS delay_seconds FROM ({{arrivals}}))
), windows AS (
    SELECT delay_seconds, count(*) FILTER (dropped) AS lost, count(*) FILTER (NOT dropped) AS kept,
        raw_caller_number IS NOT NULL AND count(DISTINCT raw_called_number) > 10 AS due,
        due AND count(DISTINCT raw_called_number) FILTER (NOT dropped) > 10 AS raised
    FROM judged
    GROUP BY delay_seconds, raw_caller_number, window_start
)
SELECT delay_seconds, coalesce(sum(lost), 0)::BIGINT AS dropped_count,
    coalesce(sum(kept), 0)::BIGINT AS kept_count, count(*) FILTER (raised) AS alert_count,
    count(*) FILTER (due AND NOT raised) AS lost_alert_count
FROM (SELECT unnest([0, 5, 30, 120, 600, 3600, 86400]) AS delay_seconds)
LEFT JOIN windows USING (delay_seconds)
GROUP BY delay_seconds
