WITH closed AS ({{in_closed_windows(call_records; kafka_timestamp; 120)}})
{{window_volume(closed; 3)}}
