-- Numbers called by more than three callers within an hour, such as a premium-rate number
-- dialled from several hijacked lines.
SELECT
    max(xdrid) AS xdrid,
    max(tenant) AS tenant,
    sum(val_euro) AS val_euro,
    sum(duration) AS duration,
    'multiple' AS raw_caller_number,
    raw_called_number,
    max(kafka_timestamp) AS alert_timestamp,
    max(event_timestamp) AS event_time,
    max(carrier_in) AS carrier_in,
    max(carrier_out) AS carrier_out,
    max(selling_dest) AS selling_dest
FROM calls
WHERE raw_called_number IS NOT NULL
GROUP BY window(event_timestamp, '1 hour'), raw_called_number
HAVING count(DISTINCT calls.raw_caller_number) > 3
