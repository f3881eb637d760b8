WITH calls AS ({{message_calls(BIGINT)}}),
    closed AS ({{in_closed_windows(calls; event_timestamp; 120)}}),
    raised AS ({{window_alerts_of(closed)}})
SELECT * FROM raised
UNION ALL BY NAME
SELECT * FROM window_alerts ANTI JOIN raised USING (caller, window_start)
