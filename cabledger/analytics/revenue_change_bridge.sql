WITH by_zone AS (
    SELECT service_type, date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month, pickup_zone,
           count(*) AS trips, sum(total_amount::DECIMAL(18, 2)) AS total
    FROM zoned_trips
    WHERE pickup_datetime IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL
),
by_month AS (
    SELECT now.service_type, now.revenue_month, sum(now.trips) AS trips, sum(now.total) AS total,
           coalesce(sum(now.total - now.trips * earlier.total / earlier.trips), 0) AS price_effect
    FROM by_zone AS now
    LEFT JOIN by_zone AS earlier
      ON earlier.service_type = now.service_type
     AND earlier.pickup_zone IS NOT DISTINCT FROM now.pickup_zone
     AND earlier.revenue_month = now.revenue_month - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT now.service_type, now.revenue_month,
       earlier.total::DOUBLE AS previous_total,
       ((now.trips - earlier.trips) * earlier.total / earlier.trips)::DOUBLE AS volume_effect,
       (now.total - now.trips * earlier.total / earlier.trips - now.price_effect)::DOUBLE AS mix_effect,
       now.price_effect::DOUBLE AS price_effect,
       now.total::DOUBLE AS total_amount
FROM by_month AS now
JOIN by_month AS earlier
  ON earlier.service_type = now.service_type
 AND earlier.revenue_month = now.revenue_month - INTERVAL 1 MONTH
