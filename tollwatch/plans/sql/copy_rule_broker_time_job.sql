SELECT {{row_alert(kafka_timestamp; simple_copy_rule)}} FROM ({{message_calls(INTEGER)}})
