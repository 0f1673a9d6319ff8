WITH placed AS (
    SELECT service_type, date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
           p.zone_id AS origin, d.zone_id AS destination, total_amount::DECIMAL(18, 2) AS total
    FROM trips
    LEFT JOIN zones AS p ON p.zone_id = pulocationid
    LEFT JOIN zones AS d ON d.zone_id = dolocationid
),
-- Each trip with a known pickup takes an equal part of what reaches its destination without one.
shared_out AS (
    SELECT *,
           count(origin) OVER arrivals AS takers,
           CASE WHEN takers = 0 THEN total::DOUBLE
                WHEN origin IS NOT NULL
                THEN (sum(total) FILTER (origin IS NULL) OVER arrivals)::DOUBLE / takers END AS taken
    FROM placed
    WINDOW arrivals AS (PARTITION BY service_type, revenue_month, destination)
)
SELECT service_type, revenue_month, origin AS pulocationid,
       coalesce(sum(total) FILTER (origin IS NOT NULL AND destination IS NOT NULL), 0)::DOUBLE AS reported_total,
       coalesce(sum(total) FILTER (origin IS NOT NULL AND destination IS NULL), 0)::DOUBLE AS recovered_total,
       coalesce(fsum(taken), 0) AS allocated_total,
       coalesce(sum(total) FILTER (origin IS NOT NULL), 0)::DOUBLE + allocated_total AS complete_total
FROM shared_out
GROUP BY service_type, revenue_month, origin
