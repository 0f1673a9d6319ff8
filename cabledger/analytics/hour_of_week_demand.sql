SELECT service_type, pickup_borough, isodow(pickup_datetime)::INTEGER AS pickup_weekday,
       hour(pickup_datetime)::INTEGER AS pickup_hour, count(*) AS trips,
       coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
       3600 * sum(trip_distance) FILTER (is_timed) / sum(seconds) FILTER (is_timed) AS avg_mph
FROM (SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) AS seconds,
             seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100 AS is_timed
      FROM zoned_trips)
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
