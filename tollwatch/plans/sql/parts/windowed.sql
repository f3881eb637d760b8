SELECT *, {{bucket(@2; @3)}} AS window_start, window_start + to_seconds(@3) AS window_end
FROM @1
WHERE @2 IS NOT NULL
