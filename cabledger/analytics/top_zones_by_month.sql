WITH monthly AS (
    SELECT pickup_zone AS revenue_zone, service_type,
           date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
           sum(total_amount::DECIMAL(18, 2)) AS total
    FROM zoned_trips
    WHERE pickup_datetime IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL
)
SELECT service_type, revenue_month,
       (row_number() OVER (in_month ORDER BY total DESC, revenue_zone))::INTEGER AS zone_rank,
       revenue_zone, total::DOUBLE AS total_amount,
       CASE WHEN sum(total) OVER in_month > 0 THEN total / sum(total) OVER in_month END AS share
FROM monthly
WHERE revenue_zone IS NOT NULL
WINDOW in_month AS (PARTITION BY service_type, revenue_month)
QUALIFY zone_rank <= 10
