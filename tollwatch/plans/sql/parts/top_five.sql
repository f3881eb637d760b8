SELECT (row_number() OVER (ORDER BY count(*) DESC, @2 NULLS LAST))::INTEGER AS place,
    @2, count(*) AS alert_count
FROM @1
GROUP BY @2
QUALIFY place <= 5
