WITH routes AS (
    SELECT pulocationid, dolocationid,
           isodow(pickup_datetime) <= 5 AND hour(pickup_datetime) IN (7, 8, 9, 16, 17, 18) AS rush_hour,
           count(*) AS trips, list_sort(list(seconds)) AS durations
    FROM (SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) AS seconds FROM trips)
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND seconds BETWEEN 60 AND 10800
    GROUP BY ALL
)
SELECT pulocationid, dolocationid, rush_hour, trips,
       durations[ceil(trips / 2)::BIGINT] AS p50_seconds,
       durations[ceil(9 * trips / 10)::BIGINT] AS p90_seconds,
       durations[ceil(99 * trips / 100)::BIGINT] AS p99_seconds
FROM routes
