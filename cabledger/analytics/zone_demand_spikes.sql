WITH daily AS (
    SELECT pulocationid, pickup_datetime::DATE AS trip_date, count(*) AS pickups
    FROM trips
    WHERE pulocationid IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, coalesce(sum(earlier.pickups), 0) / 8 AS usual_pickups
FROM daily AS this
LEFT JOIN daily AS earlier ON earlier.pulocationid = this.pulocationid
    AND isodow(earlier.trip_date) = isodow(this.trip_date)
    AND earlier.trip_date BETWEEN this.trip_date - 56 AND this.trip_date - 7
WHERE this.trip_date >= (SELECT min(file_month) + 56 FROM trips)
  AND this.trip_date <= (SELECT last_day(max(file_month)) FROM trips)
GROUP BY ALL
HAVING this.pickups >= 5 AND this.pickups > 3 * usual_pickups
