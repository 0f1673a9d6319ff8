SELECT pulocationid AS revenue_zone,
       date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
       service_type,
       sum(fare_amount::DECIMAL(18, 2))::DOUBLE AS revenue_monthly_fare,
       sum(extra::DECIMAL(18, 2))::DOUBLE AS revenue_monthly_extra,
       sum(mta_tax::DECIMAL(18, 2))::DOUBLE AS revenue_monthly_mta_tax,
       sum(tip_amount::DECIMAL(18, 2))::DOUBLE AS revenue_monthly_tip_amount,
       sum(tolls_amount::DECIMAL(18, 2))::DOUBLE AS revenue_monthly_tolls_amount,
       sum(improvement_surcharge::DECIMAL(18, 2))::DOUBLE AS revenue_monthly_improvement_surcharge,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue_monthly_total_amount,
       sum(congestion_surcharge::DECIMAL(18, 2))::DOUBLE AS revenue_monthly_congestion_surcharge,
       avg(passenger_count) AS avg_monthly_passenger_count,
       avg(trip_distance::DECIMAL(18, 2)) AS avg_monthly_trip_distance
FROM trips
GROUP BY ALL
