WITH codes AS (
    SELECT service_type, file_month,
           unnest(['vendorid', 'ratecodeid', 'payment_type', 'store_and_fwd_flag', 'trip_type']) AS column_name,
           unnest([vendorid::VARCHAR, ratecodeid::VARCHAR, payment_type::VARCHAR, store_and_fwd_flag,
                   trip_type::VARCHAR]) AS code
    FROM feed_rows
)
SELECT service_type, column_name, code, count(*) AS trips,
       count(*) / (SELECT count(*) FROM trips WHERE trips.service_type = codes.service_type) AS share,
       min(file_month) AS first_file_month, max(file_month) AS last_file_month
FROM codes
WHERE service_type = 'green' OR column_name <> 'trip_type'
GROUP BY service_type, column_name, code
