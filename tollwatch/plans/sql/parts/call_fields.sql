tenant, val_euro, duration, economic_unit_value, other_party_country, routing_dest,
service_type__desc, op35, carrier_in, carrier_out, selling_dest, raw_caller_number,
raw_called_number, paese_destinazione, event_timestamp, xdrid
