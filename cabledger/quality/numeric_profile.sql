SELECT service_type, column_name, count(v) AS value_count, count(DISTINCT v + 0) AS distinct_count,
       count(*) FILTER (v = 0) AS zero_count, count(*) FILTER (v < 0) AS negative_count,
       min(v) AS min_value, max(v) AS max_value, avg(v::DECIMAL(18, 2)) AS mean_value,
       stddev_samp(v) AS stddev_value
FROM trips
UNPIVOT INCLUDE NULLS (v FOR column_name IN (
    passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge))
GROUP BY ALL
