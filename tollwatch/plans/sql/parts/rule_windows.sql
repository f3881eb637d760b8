SELECT *, window_start + to_seconds(window_seconds) AS window_end
FROM (
    SELECT r.*, kafka_timestamp, raw_caller_number, raw_called_number, duration,
        CASE group_field
            WHEN 'raw_caller_number' THEN raw_caller_number
            WHEN 'raw_called_number' THEN raw_called_number
            WHEN 'carrier_in' THEN carrier_in
            WHEN 'carrier_out' THEN carrier_out
            ELSE selling_dest END AS group_value,
        {{bucket(event_timestamp; slide)}} - to_seconds(unnest(range(0, window_seconds, slide)))
            AS window_start
    FROM call_records JOIN @1 r ON filter_field IS NULL OR filter_value = CASE filter_field
        WHEN 'tenant' THEN tenant
        WHEN 'carrier_in' THEN carrier_in
        WHEN 'paese_destinazione' THEN paese_destinazione
        ELSE service_type__desc END
    WHERE event_timestamp IS NOT NULL
)
WHERE group_value IS NOT NULL
