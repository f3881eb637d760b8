WITH kept AS ({{latest_calls}})
SELECT tenant, carrier_out, selling_dest, count(*) AS call_count,
    coalesce(sum(val_euro), 0) AS total_value, count(*) FILTER (flagged) AS flagged_count,
    coalesce(sum(val_euro) FILTER (flagged), 0) AS flagged_value,
    count(DISTINCT raw_caller_number) FILTER (flagged) AS flagged_callers
FROM (SELECT *, xdrid IN (SELECT xdrid FROM ({{burst_calls(kept)}})) AS flagged FROM kept)
GROUP BY ALL
HAVING flagged_count > 0
