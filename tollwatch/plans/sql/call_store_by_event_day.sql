SELECT store_day, msg_offset, {{call_fields}} FROM ({{stored_calls(call_records; event_timestamp)}})
