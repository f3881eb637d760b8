SELECT msg_offset, violation[1] AS field_name, violation[2] AS reason, xdrid
FROM (SELECT msg_offset, xdrid, unnest(violations) AS violation FROM ({{checked_alerts}}))
