-- Callers who dial more than ten distinct numbers within ten minutes.
SELECT
    max(xdrid) AS xdrid,
    max(tenant) AS tenant,
    sum(val_euro) AS val_euro,
    sum(duration) AS duration,
    raw_caller_number,
    'multiple' AS raw_called_number,
    max(kafka_timestamp) AS alert_timestamp,
    max(event_timestamp) AS event_time,
    max(carrier_in) AS carrier_in,
    max(carrier_out) AS carrier_out,
    max(selling_dest) AS selling_dest
FROM calls
GROUP BY window(event_timestamp, '10 minutes'), raw_caller_number
HAVING count(DISTINCT calls.raw_called_number) > 10
