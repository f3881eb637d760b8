SELECT event_type, kafka_timestamp, carrier_out, ingest_timestamp, tenant, economic_unit_value,
    selling_dest, paese_destinazione, event_timestamp, routing_dest, duration, val_euro,
    raw_called_number, raw_caller_number, carrier_in, xdrid, other_party_country
FROM ({{message_calls(INTEGER)}})
