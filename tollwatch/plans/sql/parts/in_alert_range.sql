event_time BETWEEN TIMESTAMPTZ '2024-04-01 00:00:00+00' AND TIMESTAMPTZ '2025-04-01 00:00:00+00'
