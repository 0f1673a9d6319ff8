SELECT service_type, file_month, date_diff('month', pickup_datetime, file_month)::INTEGER AS months_late,
       count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY service_type, file_month) AS file_share,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_amount
FROM trips
GROUP BY 1, 2, 3
