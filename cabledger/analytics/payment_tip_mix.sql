SELECT service_type, revenue_month, payment_type, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY service_type, revenue_month) AS trip_share,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_amount,
       count(*) FILTER (tip_amount > 0) AS tipped_trips,
       sum(tip_amount) FILTER (can_tip) / sum(fare_amount) FILTER (can_tip) AS tip_rate
FROM (SELECT *, date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
             fare_amount > 0 AND tip_amount >= 0 AS can_tip
      FROM trips)
GROUP BY service_type, revenue_month, payment_type
