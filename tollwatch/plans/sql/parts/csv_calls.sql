SELECT line_id, read_at, f[1] AS tenant, {{number(f[2])}} AS val_euro,
    {{whole(f[3]; INTEGER)}} AS duration, {{number(f[4])}} AS economic_unit_value,
    f[5] AS other_party_country, f[6] AS routing_dest, f[7] AS service_type__desc,
    coalesce(f[8], '') AS op35, f[9] AS carrier_in, f[10] AS carrier_out, f[11] AS selling_dest,
    f[12] AS raw_caller_number, f[13] AS raw_called_number, f[14] AS paese_destinazione,
    {{time(f[15]; Europe/Rome)}} AS event_timestamp, f[16] AS xdrid
FROM ({{split_lines(call_csv_lines)}})
WHERE kind = 'call'
