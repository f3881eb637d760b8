-- A space stands for the end of a text, as no word can hold one.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') || [' ']) AS token
    FROM (
        -- CRC-32, one bit at a time: each character is folded in before the first of its 8 steps.
        SELECT doc_id, text, xor(list_reduce(
            flatten([[ascii(c)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR c IN split(doc_id::VARCHAR, '')]),
            lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
            4294967295), 4294967295) % 10 = 0 AS held_out
        FROM documents
    )
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (kinds + 1)))) AS base_score
FROM totals, tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out, train_tokens
