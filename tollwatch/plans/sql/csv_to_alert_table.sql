WITH calls AS (
    SELECT * REPLACE (val_euro::VARCHAR::DECIMAL(38, 14) AS val_euro), read_at AS kafka_timestamp
    FROM ({{csv_calls}})
)
SELECT * REPLACE (round(val_euro, 2)::DECIMAL(10, 2) AS val_euro)
FROM ({{closed_burst_alerts(calls; 600; 10; high_frequency_caller)}}) a
WHERE length(xdrid) <= 36
    AND coalesce(abs(round(a.val_euro, 2)), 0) < 100000000
    AND coalesce(length(raw_caller_number), 0) <= 20
    AND greatest(length(tenant), length(carrier_in), length(carrier_out), length(selling_dest), 0)
        <= 50
QUALIFY row_number() OVER (
    PARTITION BY xdrid ORDER BY event_time DESC, raw_caller_number DESC NULLS LAST
) = 1
