SELECT carrier_in, arrival_day, len(lags) AS call_count,
    lags[(call_count * 50 + 99) // 100] AS p50_ms, lags[(call_count * 95 + 99) // 100] AS p95_ms,
    lags[(call_count * 99 + 99) // 100] AS p99_ms, lags[-1] AS max_ms,
    len([x FOR x IN lags IF x > 5000]) AS delayed_count
FROM (
    SELECT carrier_in, {{day(kafka_timestamp)}} AS arrival_day,
        list_sort(list(epoch_ms(kafka_timestamp) - epoch_ms(event_timestamp))) AS lags
    FROM (SELECT DISTINCT * FROM call_records WHERE event_timestamp IS NOT NULL)
    GROUP BY ALL
)
