WITH minutes AS (
    SELECT carrier_in, {{bucket(kafka_timestamp; 60)}} AS arrival, count(*) AS calls
    FROM call_records
    WHERE carrier_in IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT *, sum(calls) OVER () AS everything, sum(calls) OVER (PARTITION BY carrier_in) AS own,
        sum(calls) OVER (ORDER BY arrival) AS until_here,
        sum(calls) OVER (ORDER BY arrival DESC) AS from_here
    FROM minutes
), gaps AS (
    SELECT carrier_in, {{day(arrival)}} AS arrival_day, arrival + INTERVAL 1 MINUTE AS silent_from,
        lead(arrival) OVER w AS silent_until,
        (everything - until_here - lead(from_here, 1, 0) OVER w)::DOUBLE * own / everything
            AS expected_calls
    FROM placed
    WINDOW w AS (PARTITION BY carrier_in ORDER BY arrival)
)
SELECT *, expected_calls >= 20 AS is_suspect
FROM gaps
WHERE expected_calls > 0
QUALIFY row_number() OVER (
    PARTITION BY carrier_in, arrival_day ORDER BY expected_calls DESC, silent_from DESC
) = 1
