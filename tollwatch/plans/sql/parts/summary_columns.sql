coalesce(sum(val_euro), 0) AS total_value, avg(val_euro) AS avg_value,
coalesce(sum(duration), 0)::BIGINT AS total_duration, avg(duration) AS avg_duration,
count(xdrid) AS call_count
