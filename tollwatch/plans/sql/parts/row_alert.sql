xdrid, tenant, val_euro, duration, raw_caller_number, raw_called_number,
kafka_timestamp AS alert_timestamp, @1 AS event_time, carrier_in, carrier_out, selling_dest,
'@2' AS rule_name
