WITH RECURSIVE targets AS (
    SELECT DISTINCT raw_caller_number AS caller, raw_called_number AS target
    FROM ({{burst_calls(call_records)}})
), links AS (
    SELECT DISTINCT a.caller, b.caller AS other FROM targets a JOIN targets b USING (target)
), labels(caller, ring_id) AS (
    SELECT caller, min(other) FROM links GROUP BY caller
    UNION
    SELECT other, ring_id FROM labels JOIN links USING (caller)
), members AS (
    SELECT caller, min(ring_id) AS ring_id FROM labels GROUP BY caller
), rings AS (
    SELECT ring_id, count(DISTINCT caller) AS ring_size, count(DISTINCT target) AS target_count
    FROM members JOIN targets USING (caller)
    GROUP BY ring_id
)
SELECT caller AS raw_caller_number, rings.* FROM members JOIN rings USING (ring_id)
