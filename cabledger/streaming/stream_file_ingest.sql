SELECT service_type, file_month, count(*) AS row_count,
       count(*) FILTER (pickup_datetime IS NULL) AS null_pickups,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_amount
FROM csv_trips
GROUP BY ALL
