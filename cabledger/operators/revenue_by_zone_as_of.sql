WITH fetched AS (SELECT DISTINCT * FROM zone_lookup_fetches),
fetch_times AS (SELECT DISTINCT fetched_at FROM fetched),
dated AS (
    SELECT *, coalesce((SELECT max(fetched_at) FROM fetch_times WHERE fetched_at <= pickup_datetime),
                       (SELECT min(fetched_at) FROM fetch_times)) AS in_force
    FROM trips
    WHERE pickup_datetime IS NOT NULL
)
SELECT p.zone AS revenue_zone,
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
FROM dated
JOIN fetched AS p ON p.fetched_at = in_force AND p.locationid = pulocationid::VARCHAR
JOIN fetched AS d ON d.fetched_at = in_force AND d.locationid = dolocationid::VARCHAR
GROUP BY ALL
