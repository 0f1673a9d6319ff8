WITH waits AS (
    SELECT arrival.dolocationid AS locationid, hour(arrival.dropoff_datetime)::INTEGER AS dropoff_hour,
           date_diff('second', arrival.dropoff_datetime, next_fare.pickup_datetime) AS wait
    FROM (SELECT * FROM trips WHERE dolocationid IS NOT NULL AND dropoff_datetime IS NOT NULL) AS arrival
    ASOF LEFT JOIN (SELECT * FROM trips WHERE pickup_datetime IS NOT NULL) AS next_fare
        ON next_fare.pulocationid = arrival.dolocationid AND next_fare.pickup_datetime > arrival.dropoff_datetime
)
SELECT locationid, dropoff_hour, count(*) AS dropoffs, count(*) FILTER (wait <= 3600) AS followed,
       avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM waits
GROUP BY ALL
