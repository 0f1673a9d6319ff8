WITH active AS (
    SELECT service_type, vendorid, pickup_datetime::DATE AS day, count(*) AS trips
    FROM trips
    WHERE vendorid IS NOT NULL AND date_trunc('month', pickup_datetime) = file_month
    GROUP BY ALL
)
SELECT service_type, vendorid, earlier.day + 1 AS gap_start, min(later.day) - 1 AS gap_end,
       (min(later.day) - earlier.day - 1)::INTEGER AS gap_days, earlier.trips AS trips_day_before
FROM active AS earlier
JOIN active AS later USING (service_type, vendorid)
WHERE later.day > earlier.day
GROUP BY service_type, vendorid, earlier.day, earlier.trips
HAVING gap_days > 0
