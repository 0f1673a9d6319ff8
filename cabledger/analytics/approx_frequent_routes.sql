SELECT service_type, pulocationid, dolocationid, hour(pickup_datetime)::INTEGER AS pickup_hour,
       count(*) AS estimated_trips, (sum(count(*)) OVER (PARTITION BY service_type))::BIGINT AS service_trips
FROM trips
WHERE pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY 1, 2, 3, 4
QUALIFY estimated_trips >= 0.001 * service_trips
