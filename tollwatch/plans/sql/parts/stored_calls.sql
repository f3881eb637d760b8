SELECT {{day(@2)}} AS store_day, * FROM @1
WHERE xdrid IS NOT NULL AND @2 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_day, xdrid ORDER BY msg_offset DESC) = 1
