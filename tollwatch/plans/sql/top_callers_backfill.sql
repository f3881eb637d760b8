WITH calls AS ({{windowed(call_records; event_timestamp; 120)}})
{{window_alerts_of(calls)}}
