max(xdrid) AS xdrid, max(tenant) AS tenant, sum(val_euro) AS val_euro,
try_cast(sum(duration) AS INTEGER) AS duration, @1 AS raw_caller_number, @2 AS raw_called_number,
max(kafka_timestamp) AS alert_timestamp, max(event_timestamp) AS event_time,
max(carrier_in) AS carrier_in, max(carrier_out) AS carrier_out,
max(selling_dest) AS selling_dest, '@3' AS rule_name
