SELECT service_type, file_month, count(*) AS row_count,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_amount,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM trips
GROUP BY ALL
