WITH alerts AS (
    SELECT * FROM call_alerts
    QUALIFY row_number() OVER (PARTITION BY raw_caller_number, event_time ORDER BY xdrid DESC) = 1
)
SELECT c.msg_offset, c.xdrid, c.raw_caller_number, c.event_timestamp, c.val_euro,
    a.xdrid AS alert_xdrid, a.rule_name, a.event_time AS alert_time
FROM call_records c
ASOF JOIN alerts a ON c.raw_caller_number = a.raw_caller_number AND c.event_timestamp > a.event_time
WHERE c.event_timestamp <= a.event_time + INTERVAL 24 HOUR
