WITH shown AS (SELECT * FROM ({{upserted_alerts(xdrid)}}) WHERE {{in_alert_range}})
SELECT 'carrier_in' AS panel, place, carrier_in AS group_value, alert_count
FROM ({{top_five(shown; carrier_in)}})
UNION ALL SELECT 'carrier_out', * FROM ({{top_five(shown; carrier_out)}})
UNION ALL SELECT 'selling_dest', * FROM ({{top_five(shown; selling_dest)}})
