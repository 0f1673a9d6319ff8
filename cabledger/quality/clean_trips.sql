WITH valid AS (
    SELECT * REPLACE (CASE upper(trim(store_and_fwd_flag, ' ')) WHEN 'Y' THEN 'Y' WHEN 'N' THEN 'N' END
                      AS store_and_fwd_flag)
    FROM trips
    WHERE pickup_datetime >= file_month - INTERVAL 12 MONTH
      AND pickup_datetime < file_month + INTERVAL 2 MONTH
      AND dropoff_datetime > pickup_datetime
      AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOUR
      AND trip_distance >= 0 AND total_amount >= 0
      AND pulocationid IN (SELECT zone_id FROM zones)
      AND dolocationid IN (SELECT zone_id FROM zones)
)
SELECT * EXCLUDE (file_month), min(file_month) AS file_month FROM valid GROUP BY ALL
