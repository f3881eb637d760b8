WITH RECURSIVE edges AS ({{call_edges}}),
numbers AS (
    SELECT a, count(*) AS neighbour_count,
        EXISTS (SELECT 1 FROM call_alerts WHERE raw_caller_number = a) AS is_source
    FROM edges
    GROUP BY a
), nodes AS (
    SELECT *, if(is_source, 1 / count(*) FILTER (is_source) OVER (), 0)::DOUBLE AS base FROM numbers
), scores(step, a, score) AS (
    SELECT 0, a, base FROM nodes
    UNION ALL
    SELECT step + 1, b, 0.15 * any_value(receiver.base) + 0.85 * sum(score / sender.neighbour_count)
    FROM scores
    JOIN nodes sender USING (a)
    JOIN edges USING (a)
    JOIN nodes receiver ON receiver.a = b
    WHERE step < 10
    GROUP BY step, b
)
SELECT a AS phone_number, is_source, neighbour_count, score AS risk_score
FROM nodes JOIN scores USING (a)
WHERE step = 10
