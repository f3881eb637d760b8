SELECT {{row_alert(event_timestamp; costly_call)}}
FROM call_records
WHERE val_euro > 10 OR (duration >= 1800 AND other_party_country <> 'XA')
