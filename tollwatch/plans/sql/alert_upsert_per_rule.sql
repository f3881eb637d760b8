{{upserted_alerts(rule_name, xdrid)}}
