SELECT raw_caller_number AS a, raw_called_number AS b FROM call_records WHERE a <> b
UNION
SELECT raw_called_number AS a, raw_caller_number AS b FROM call_records WHERE a <> b
