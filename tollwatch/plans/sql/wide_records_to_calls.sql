SELECT file_name, {{call_fields}} FROM ({{switch_calls}})
