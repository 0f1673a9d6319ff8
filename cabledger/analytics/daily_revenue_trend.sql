WITH calendar AS (
    SELECT service_type,
           unnest(generate_series((SELECT min(file_month) FROM trips),
                                  (SELECT last_day(max(file_month)) FROM trips), INTERVAL 1 DAY))::DATE AS trip_date
    FROM layouts
),
daily AS (
    SELECT calendar.*, count(pickup_datetime) AS trips, coalesce(sum(total_amount::DECIMAL(18, 2)), 0) AS total
    FROM calendar
    LEFT JOIN trips ON trips.service_type = calendar.service_type AND pickup_datetime::DATE = trip_date
    GROUP BY ALL
)
SELECT service_type, trip_date, trips, total::DOUBLE AS total_amount,
       avg(total) OVER (by_day ROWS 6 PRECEDING) AS avg_7_days,
       (sum(total) OVER by_day)::DOUBLE AS running_total
FROM daily
WINDOW by_day AS (PARTITION BY service_type ORDER BY trip_date)
