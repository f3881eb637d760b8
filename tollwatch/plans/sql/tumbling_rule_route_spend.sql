SELECT 'route_spend' AS rule_name, carrier_out, selling_dest, window_start, window_end,
    count(*) AS call_count, count(DISTINCT raw_caller_number) AS caller_count,
    round(sum(c.val_euro), 4) AS val_euro, max(xdrid) AS xdrid
FROM ({{windowed(call_records; event_timestamp; 3600)}}) c
WHERE duration > 0
GROUP BY ALL
HAVING call_count > 3 AND round(sum(c.val_euro), 4) > 100
