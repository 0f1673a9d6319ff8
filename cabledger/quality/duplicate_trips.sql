SELECT service_type, vendorid, pickup_datetime, pulocationid, dolocationid, count(*) AS copies,
       count(DISTINCT (dropoff_datetime, store_and_fwd_flag, ratecodeid, passenger_count, trip_distance,
                       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                       total_amount, payment_type, congestion_surcharge)) AS versions,
       min(file_month) AS first_file_month, max(file_month) AS last_file_month
FROM trips
GROUP BY ALL
HAVING copies > 1
