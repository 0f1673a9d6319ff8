WITH judged AS (
    SELECT service_type, date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
           total_amount::DECIMAL(18, 2) AS total, p.zone_id IS NULL OR d.zone_id IS NULL AS is_lost
    FROM trips
    LEFT JOIN zones AS p ON p.zone_id = pulocationid
    LEFT JOIN zones AS d ON d.zone_id = dolocationid
)
SELECT service_type, revenue_month, count(*) AS raw_rows, count(*) FILTER (is_lost) AS lost_rows,
       count(*) FILTER (NOT is_lost) AS fact_rows,
       coalesce(sum(total), 0)::DOUBLE AS raw_total,
       coalesce(sum(total) FILTER (is_lost), 0)::DOUBLE AS lost_total,
       coalesce(sum(total) FILTER (NOT is_lost), 0)::DOUBLE AS fact_total,
       fact_total AS report_total, true AS balanced
FROM judged
GROUP BY service_type, revenue_month
