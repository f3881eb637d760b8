SELECT TIMESTAMPTZ '2025-03-27 00:00:00+00' + to_seconds(range) AS bucket_start
FROM range(0, 2 * 86400, @1)
