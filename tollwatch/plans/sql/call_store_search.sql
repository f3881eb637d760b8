SELECT store_day, ingest_timestamp, {{call_fields}}
FROM ({{shown_calls}})
WHERE paese_destinazione = 'ORBISAT NET'
