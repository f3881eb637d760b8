SELECT *,
    CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
         WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'bad'
         WHEN f[1] = 'tenant' THEN 'header'
         ELSE 'call' END AS kind
FROM (
    SELECT *,
        [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
         FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS line FROM @1)
)
