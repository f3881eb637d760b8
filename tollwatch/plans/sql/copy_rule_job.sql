SELECT {{row_alert(event_timestamp; simple_copy_rule)}} FROM ({{message_calls(INTEGER)}})
