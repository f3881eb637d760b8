SELECT *,
    if(j IS NULL, [['msg_value', 'malformed']], [v FOR v IN [
        CASE WHEN xdrid IS NULL THEN ['xdrid', 'missing'] END,
        CASE WHEN rule_name IS NULL THEN ['rule_name', 'missing'] END,
        CASE WHEN length(xdrid) > 36 THEN ['xdrid', 'too_long'] END,
        CASE WHEN length(tenant) > 50 THEN ['tenant', 'too_long'] END,
        CASE WHEN length(raw_caller_number) > 20 THEN ['raw_caller_number', 'too_long'] END,
        CASE WHEN length(raw_called_number) > 20 THEN ['raw_called_number', 'too_long'] END,
        CASE WHEN length(carrier_in) > 50 THEN ['carrier_in', 'too_long'] END,
        CASE WHEN length(carrier_out) > 50 THEN ['carrier_out', 'too_long'] END,
        CASE WHEN length(selling_dest) > 50 THEN ['selling_dest', 'too_long'] END,
        CASE WHEN length(rule_name) > 100 THEN ['rule_name', 'too_long'] END,
        CASE WHEN amount IS NOT NULL AND val_euro IS NULL THEN ['val_euro', 'out_of_range'] END
    ] IF v IS NOT NULL]) AS violations
FROM (
    SELECT msg_offset, j, {{number(j->>'val_euro')}} AS amount,
        j->>'xdrid' AS xdrid, j->>'tenant' AS tenant,
        CASE WHEN amount IS NOT NULL THEN
            try_cast(round(try_cast(trim(j->>'val_euro') AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2))
        END AS val_euro,
        {{whole(j->>'duration'; INTEGER)}} AS duration,
        j->>'raw_caller_number' AS raw_caller_number, j->>'raw_called_number' AS raw_called_number,
        {{time(j->>'timestamp'; UTC)}} AS alert_timestamp,
        {{time(j->>'event_time'; UTC)}} AS event_time, broker_time AS processing_time,
        j->>'carrier_in' AS carrier_in, j->>'carrier_out' AS carrier_out,
        j->>'selling_dest' AS selling_dest, j->>'rule_name' AS rule_name
    FROM (SELECT *, {{json_object(msg_value)}} AS j FROM alert_messages)
)
