SELECT *, coalesce(slide_seconds, window_seconds) AS slide
FROM (
    SELECT * FROM @1
    QUALIFY row_number() OVER (PARTITION BY rule_name ORDER BY rule_version DESC, rule_id DESC) = 1
)
WHERE is_active AND threshold IS NOT NULL
    AND group_field
        IN ('raw_caller_number', 'raw_called_number', 'carrier_in', 'carrier_out', 'selling_dest')
    AND metric IN ('calls', 'distinct_called', 'distinct_callers', 'total_duration')
    AND coalesce(filter_field, 'tenant')
        IN ('tenant', 'carrier_in', 'paese_destinazione', 'service_type__desc')
    AND window_seconds > 0 AND slide > 0 AND window_seconds % slide = 0
