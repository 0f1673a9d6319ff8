WITH files AS (
    SELECT service_type, file_month, lag(file_month) OVER in_order AS previous_month,
           count(*) AS trips, lag(count(*)) OVER in_order AS previous_trips
    FROM trips
    GROUP BY service_type, file_month
    WINDOW in_order AS (PARTITION BY service_type ORDER BY file_month)
),
bins AS (
    SELECT files.*,
           CASE WHEN fare_amount < 0 THEN -1 WHEN fare_amount >= 100 THEN 100 ELSE floor(fare_amount) END AS bin,
           count(*) FILTER (t.file_month = files.file_month) AS in_this,
           count(*) FILTER (t.file_month = previous_month) AS in_previous
    FROM files
    JOIN trips AS t ON t.service_type = files.service_type AND t.file_month IN (files.file_month, previous_month)
    WHERE previous_month IS NOT NULL
    GROUP BY ALL
)
SELECT service_type, file_month, previous_month, trips, previous_trips,
       sum(abs(in_this / trips - in_previous / previous_trips)) / 2 AS drift
FROM bins
GROUP BY ALL
