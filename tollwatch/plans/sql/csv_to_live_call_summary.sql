WITH calls AS (SELECT *, line_id AS msg_offset FROM ({{csv_calls}}))
SELECT {{bucket(read_at; 60)}} AS bucket_start, {{summary_columns}}
FROM ({{stored_calls(calls; read_at)}})
GROUP BY bucket_start
