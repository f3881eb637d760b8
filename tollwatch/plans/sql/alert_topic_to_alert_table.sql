{{upserted_alerts(xdrid)}}
