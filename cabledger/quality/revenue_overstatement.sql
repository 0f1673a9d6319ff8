WITH records AS (
    SELECT service_type, date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
           total_amount::DECIMAL(18, 2) AS total,
           row_number() OVER (
               PARTITION BY service_type, vendorid, pickup_datetime, dropoff_datetime,
                            pulocationid, dolocationid, total_amount < 0
               ORDER BY file_month DESC, total_amount DESC
           ) = 1 OR pickup_datetime IS NULL OR total_amount IS NULL AS is_settled
    FROM zoned_trips
)
SELECT service_type, revenue_month,
       count(*) AS reported_rows,
       count(*) FILTER (is_settled) AS settled_rows,
       sum(total)::DOUBLE AS reported_total,
       (sum(total) FILTER (is_settled))::DOUBLE AS settled_total,
       coalesce(sum(total) FILTER (NOT is_settled), 0)::DOUBLE AS overstatement
FROM records
GROUP BY service_type, revenue_month
