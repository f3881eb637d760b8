j->>'tenant' AS tenant, {{number(j->>'val_euro')}} AS val_euro,
{{whole(j->>'duration'; @1)}} AS duration,
{{number(j->>'economicUnitValue')}} AS economic_unit_value,
j->>'other_party_country' AS other_party_country, j->>'routing_dest' AS routing_dest,
j->>'service_type__desc' AS service_type__desc, j->>'carrier_in' AS carrier_in,
j->>'carrier_out' AS carrier_out, j->>'selling_dest' AS selling_dest,
j->>'raw_caller_number' AS raw_caller_number, j->>'raw_called_number' AS raw_called_number,
j->>'paese_destinazione' AS paese_destinazione
