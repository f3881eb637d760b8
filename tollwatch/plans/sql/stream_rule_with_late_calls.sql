WITH calls AS (
    SELECT *, {{day(kafka_timestamp)}} AS delivery
    FROM ({{windowed(call_records; event_timestamp; 600)}})
), marks AS (
    SELECT delivery, left_behind, lag(left_behind) OVER (ORDER BY delivery) AS met
    FROM (
        SELECT delivery,
            max(max(event_timestamp)) OVER (ORDER BY delivery) - INTERVAL 5 SECOND AS left_behind
        FROM calls
        GROUP BY delivery
    )
), kept AS (
    SELECT * FROM calls JOIN marks USING (delivery) WHERE met IS NULL OR window_end > met
)
SELECT w.*, min(delivery) AS emitted_on
FROM ({{window_volume(kept; 10)}}) w
JOIN marks ON window_start + INTERVAL 10 MINUTE <= left_behind
GROUP BY ALL
