WITH old_rows AS (
    FROM yellow_trips WHERE file_month IN (SELECT file_month FROM yellow_reissues)
),
new_rows AS (
    SELECT * EXCLUDE (issued_at) FROM newest_issues
),
moved AS (
    SELECT *, -1 AS direction FROM (FROM old_rows EXCEPT ALL FROM new_rows)
    UNION ALL
    SELECT *, 1 AS direction FROM (FROM new_rows EXCEPT ALL FROM old_rows)
),
by_trip AS (
    SELECT file_month,
           count(DISTINCT moved) FILTER (direction < 0) AS withdrawn,
           count(DISTINCT moved) FILTER (direction > 0) AS added,
           any_value(moved) FILTER (direction < 0) AS went,
           any_value(moved) FILTER (direction > 0) AS came,
           sum(direction) AS row_change,
           coalesce(sum(direction * total_amount::DECIMAL(18, 2)), 0) AS total_change
    FROM moved
    GROUP BY file_month, vendorid, tpep_pickup_datetime, pulocationid, dolocationid
)
SELECT file_month,
       CASE WHEN withdrawn = 0 THEN 'added' WHEN added = 0 THEN 'withdrawn'
            WHEN added = 1 AND withdrawn = 1 THEN 'corrected' ELSE 'ambiguous' END AS change,
       CASE WHEN added = 1 AND withdrawn = 1 THEN concat_ws(
           ',',
           if(went.tpep_dropoff_datetime IS DISTINCT FROM came.tpep_dropoff_datetime, 'tpep_dropoff_datetime', NULL),
           if(went.passenger_count IS DISTINCT FROM came.passenger_count, 'passenger_count', NULL),
           if(went.trip_distance IS DISTINCT FROM came.trip_distance, 'trip_distance', NULL),
           if(went.ratecodeid IS DISTINCT FROM came.ratecodeid, 'ratecodeid', NULL),
           if(went.store_and_fwd_flag IS DISTINCT FROM came.store_and_fwd_flag, 'store_and_fwd_flag', NULL),
           if(went.payment_type IS DISTINCT FROM came.payment_type, 'payment_type', NULL),
           if(went.fare_amount IS DISTINCT FROM came.fare_amount, 'fare_amount', NULL),
           if(went.extra IS DISTINCT FROM came.extra, 'extra', NULL),
           if(went.mta_tax IS DISTINCT FROM came.mta_tax, 'mta_tax', NULL),
           if(went.tip_amount IS DISTINCT FROM came.tip_amount, 'tip_amount', NULL),
           if(went.tolls_amount IS DISTINCT FROM came.tolls_amount, 'tolls_amount', NULL),
           if(went.improvement_surcharge IS DISTINCT FROM came.improvement_surcharge, 'improvement_surcharge', NULL),
           if(went.total_amount IS DISTINCT FROM came.total_amount, 'total_amount', NULL),
           if(went.congestion_surcharge IS DISTINCT FROM came.congestion_surcharge, 'congestion_surcharge', NULL)
       ) END AS changed_columns,
       count(*) AS trips,
       sum(row_change)::BIGINT AS row_change,
       sum(total_change)::DOUBLE AS total_change
FROM by_trip
GROUP BY 1, 2, 3
