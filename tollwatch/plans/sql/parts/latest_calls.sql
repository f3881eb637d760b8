SELECT * FROM call_records
WHERE xdrid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY xdrid ORDER BY msg_offset DESC) = 1
