WITH long_windows AS ({{windowed(call_records; event_timestamp; 600)}}),
short_windows AS ({{windowed(call_records; event_timestamp; 120)}}),
flagged AS (
    SELECT 'high_frequency_caller' AS name, list(DISTINCT raw_caller_number) AS callers
    FROM ({{window_volume(long_windows; 10)}})
    UNION ALL
    SELECT 'rapid_dialler', list(DISTINCT raw_caller_number)
    FROM ({{window_volume(short_windows; 20)}})
    UNION ALL
    SELECT 'top_callers', list(DISTINCT raw_caller_number) FROM ({{window_volume(short_windows; 3)}})
    UNION ALL
    SELECT 'costly_call', list(DISTINCT raw_caller_number) FROM long_windows WHERE val_euro > 10
), known AS (
    SELECT name, list_distinct(coalesce(callers, [])) AS callers FROM flagged
)
SELECT a.name AS rule_a, b.name AS rule_b, len(list_intersect(a.callers, b.callers)) AS both_count,
    len(a.callers) - both_count AS only_a_count, len(b.callers) - both_count AS only_b_count,
    both_count / nullif(both_count + only_a_count + only_b_count, 0) AS overlap_share
FROM known a JOIN known b ON a.name < b.name
