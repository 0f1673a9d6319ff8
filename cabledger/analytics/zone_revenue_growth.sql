WITH monthly AS (
    SELECT pickup_zone AS revenue_zone, service_type,
           date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
           sum(total_amount::DECIMAL(18, 2)) AS total
    FROM zoned_trips
    WHERE pickup_datetime IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL
)
SELECT this.revenue_zone, this.service_type, this.revenue_month, this.total::DOUBLE AS total_amount,
       this.total / max(other.total) FILTER (
           other.total > 0 AND other.revenue_month = this.revenue_month - INTERVAL 1 MONTH) AS month_ratio,
       this.total / max(other.total) FILTER (
           other.total > 0 AND other.revenue_month = this.revenue_month - INTERVAL 12 MONTH) AS year_ratio,
       (sum(other.total) FILTER (year(other.revenue_month) = year(this.revenue_month)))::DOUBLE AS year_to_date
FROM monthly AS this
JOIN monthly AS other ON other.revenue_zone IS NOT DISTINCT FROM this.revenue_zone
    AND other.service_type = this.service_type AND other.revenue_month <= this.revenue_month
GROUP BY this.revenue_zone, this.service_type, this.revenue_month, this.total
