SELECT grouping(pickup_borough, revenue_month, service_type)::INTEGER AS total_level,
       pickup_borough, revenue_month, service_type, count(*) AS trips,
       count(DISTINCT pulocationid) AS pickup_zones,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_amount,
       sum(tip_amount::DECIMAL(18, 2))::DOUBLE AS tip_amount,
       avg(trip_distance::DECIMAL(18, 2)) AS avg_trip_distance
FROM (SELECT *, date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month FROM zoned_trips)
GROUP BY CUBE (pickup_borough, revenue_month, service_type)
HAVING count(*) > 0
