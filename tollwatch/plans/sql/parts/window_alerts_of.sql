SELECT raw_caller_number AS caller, window_start, window_end,
    'Caller chiamati > 3 in 2 minuti' AS rule_name,
    count(DISTINCT raw_called_number) AS distinct_called_count, max(tenant) AS tenant,
    coalesce(sum(val_euro), 0) AS val_euro, sum(duration)::BIGINT AS duration,
    coalesce(sum(economic_unit_value), 0) AS economic_unit_value,
    max(other_party_country) AS other_party_country, max(routing_dest) AS routing_dest,
    max(service_type__desc) AS service_type__desc, max(carrier_in) AS carrier_in,
    max(carrier_out) AS carrier_out, max(selling_dest) AS selling_dest,
    max(paese_destinazione) AS paese_destinazione, max(xdrid) AS xdrid
FROM @1
WHERE raw_caller_number IS NOT NULL
GROUP BY ALL
HAVING distinct_called_count > 3
