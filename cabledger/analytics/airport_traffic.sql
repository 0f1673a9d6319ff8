SELECT airport_id, direction, other_borough, date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
       count(*) AS trips, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_amount,
       avg(fare_amount::DECIMAL(18, 2)) AS avg_fare
FROM (
    SELECT pulocationid AS airport_id, 'from' AS direction, dropoff_borough AS other_borough, *
    FROM zoned_trips WHERE pickup_service_zone = 'Airport'
    UNION ALL
    SELECT dolocationid, 'to', pickup_borough, * FROM zoned_trips WHERE dropoff_service_zone = 'Airport'
)
GROUP BY ALL
