SELECT file_name, count(DISTINCT read_at) AS read_count, min(read_at) AS first_read_at,
    max(read_at) AS last_read_at, count(*) AS line_count,
    count(*) FILTER (kind = 'blank') AS blank_lines, count(*) FILTER (kind = 'bad') AS bad_lines,
    count(*) FILTER (kind = 'header') AS header_lines, count(*) FILTER (kind = 'call') AS call_lines
FROM ({{split_lines(call_csv_lines)}})
GROUP BY file_name
