SELECT service_type, ratecodeid,
       list_max([low FOR low IN [0, 1, 2, 5, 10, 20, 100] IF low <= trip_distance]) AS band_from,
       count(*) AS trips, median(fare_amount) AS median_fare,
       sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM trips
WHERE trip_distance > 0 AND fare_amount > 0
GROUP BY 1, 2, 3
