WITH judged AS (
    SELECT * REPLACE (CASE upper(trim(store_and_fwd_flag, ' ')) WHEN 'Y' THEN 'Y' WHEN 'N' THEN 'N' END
                      AS store_and_fwd_flag),
           CASE WHEN (date_diff('month', pickup_datetime, file_month) BETWEEN -1 AND 12) IS NOT TRUE
                THEN 'implausible_pickup_time'
                WHEN (date_diff('second', pickup_datetime, dropoff_datetime) BETWEEN 1 AND 86400) IS NOT TRUE
                THEN 'implausible_duration'
                WHEN (trip_distance >= 0) IS NOT TRUE THEN 'implausible_distance'
                WHEN (total_amount >= 0) IS NOT TRUE THEN 'implausible_total'
                WHEN pulocationid IS NULL THEN 'null_pickup'
                WHEN NOT EXISTS (FROM zones WHERE zone_id = pulocationid) THEN 'unknown_pickup'
                WHEN dolocationid IS NULL THEN 'null_dropoff'
                WHEN NOT EXISTS (FROM zones WHERE zone_id = dolocationid) THEN 'unknown_dropoff' END AS reason
    FROM trips
),
records AS (
    SELECT * EXCLUDE (file_month) FROM judged
),
clean AS (
    SELECT DISTINCT * FROM records WHERE reason IS NULL
),
verdicts AS (
    SELECT *, 'clean' AS verdict FROM clean
    UNION ALL
    SELECT *, coalesce(reason, 'surplus_copy') FROM (FROM records EXCEPT ALL FROM clean)
)
SELECT service_type, date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month, verdict,
       count(*) AS trips, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY service_type, revenue_month) AS trip_share
FROM verdicts
GROUP BY service_type, revenue_month, verdict
