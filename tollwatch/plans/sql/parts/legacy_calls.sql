SELECT read_at, f[1] AS raw_caller_number, f[2] AS raw_called_number,
    {{time(f[3]; UTC)}} AS event_timestamp
FROM ({{split_lines(legacy_csv_lines)}})
WHERE kind IN ('call', 'header')
