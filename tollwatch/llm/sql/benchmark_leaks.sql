WITH words AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS word
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), shingles AS (
    SELECT DISTINCT is_item, id,
        unnest([array_to_string(word[i:i + 4], ' ') FOR i IN range(1, len(word) - 3)]) AS shingle
    FROM words
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingles WHERE is_item
), leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, size
    HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated,
    list_sort(list_distinct(list(item_id))) AS item_ids,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
