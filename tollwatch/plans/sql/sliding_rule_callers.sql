SELECT DISTINCT raw_caller_number, event_timestamp AS event_time,
    count(DISTINCT raw_called_number) OVER (
        PARTITION BY raw_caller_number ORDER BY epoch_us(event_timestamp)
        RANGE BETWEEN 119999999 PRECEDING AND CURRENT ROW
    ) AS distinct_called_count
FROM call_records
WHERE raw_caller_number IS NOT NULL AND raw_called_number IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY distinct_called_count > 20
