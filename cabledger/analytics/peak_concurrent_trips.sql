WITH spans AS (
    SELECT service_type, pickup_datetime, dropoff_datetime,
           unnest(list_distinct([pickup_datetime::DATE, (dropoff_datetime - INTERVAL 1 SECOND)::DATE])) AS trip_date
    FROM trips
    WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOUR
),
instants AS (
    SELECT DISTINCT service_type, trip_date, greatest(pickup_datetime, trip_date::TIMESTAMP) AS peak_at FROM spans
)
SELECT service_type, trip_date, count(*) AS peak_trips, peak_at
FROM instants
JOIN spans USING (service_type, trip_date)
WHERE pickup_datetime <= peak_at AND peak_at < dropoff_datetime
GROUP BY service_type, trip_date, peak_at
QUALIFY row_number() OVER (PARTITION BY service_type, trip_date ORDER BY count(*) DESC, peak_at) = 1
