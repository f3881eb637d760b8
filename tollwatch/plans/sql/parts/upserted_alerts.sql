SELECT * EXCLUDE (msg_offset) REPLACE (
    first(processing_time) OVER (PARTITION BY @1 ORDER BY msg_offset) AS processing_time
)
FROM ({{alert_versions}})
QUALIFY row_number() OVER (PARTITION BY @1 ORDER BY msg_offset DESC) = 1
