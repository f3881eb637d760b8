WITH objects AS (
    SELECT {{json_object(record_json)}} AS j FROM wide_records WHERE j IS NOT NULL
), fields AS (
    SELECT unnest(json_keys(j)) AS field_name, unnest(json_type(j, '$.*')) AS kind,
        unnest(json_extract_string(j, '$.*')) AS text
    FROM objects
)
SELECT field_name, (SELECT count(*) FROM objects) - count(*) AS missing_count,
    count(*) FILTER (kind = 'NULL') AS null_count,
    count(*) FILTER (kind = 'VARCHAR') AS string_count,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_count,
    count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS other_count,
    (max(length(text)) FILTER (kind = 'VARCHAR'))::INTEGER AS max_length
FROM fields
GROUP BY field_name
