SELECT raw_caller_number, window_start,
    count(DISTINCT raw_called_number) AS distinct_called_count, count(*) AS call_count,
    sum(val_euro) AS val_euro
FROM @1
GROUP BY ALL
HAVING distinct_called_count > @2
