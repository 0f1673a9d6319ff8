WITH files AS (
    SELECT service_type, file_month, count(*) AS trips,
           count(*) FILTER (pickup_datetime IS NULL OR dropoff_datetime IS NULL) / count(*) AS untimed_share,
           count(*) FILTER (date_trunc('month', pickup_datetime) <> file_month) / count(*) AS off_month_share,
           count(*) FILTER (p.zone_id IS NULL OR d.zone_id IS NULL) / count(*) AS unzoned_share,
           count(*) FILTER (date_diff('second', pickup_datetime, dropoff_datetime) NOT BETWEEN 1 AND 86400)
               / count(*) AS bad_duration_share,
           count(*) FILTER (total_amount < 0) / count(*) AS negative_share,
           count(*) / lag(count(*)) OVER (PARTITION BY service_type ORDER BY file_month) AS volume_ratio
    FROM trips
    LEFT JOIN zones AS p ON p.zone_id = pulocationid
    LEFT JOIN zones AS d ON d.zone_id = dolocationid
    GROUP BY service_type, file_month
)
SELECT *,
       concat_ws(',', if(untimed_share > 0.02, 'untimed', NULL),
                      if(off_month_share > 0.10, 'off_month', NULL),
                      if(unzoned_share > 0.05, 'unzoned', NULL),
                      if(bad_duration_share > 0.05, 'bad_duration', NULL),
                      if(negative_share > 0.03, 'negative', NULL),
                      if(volume_ratio NOT BETWEEN 0.5 AND 2, 'volume', NULL)) AS failed_checks,
       failed_checks = '' AS passed
FROM files
