WITH sides AS (
    SELECT *, true AS is_old, file_month NOT IN (SELECT file_month FROM newest_issues) AS is_new
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT *, false AS is_old, true AS is_new FROM newest_issues
),
figures AS (
    SELECT p.zone AS revenue_zone, date_trunc('month', tpep_pickup_datetime)::TIMESTAMP AS revenue_month,
           count(*) FILTER (is_old) AS old_trips, count(*) FILTER (is_new) AS new_trips,
           coalesce(sum(total_amount::DECIMAL(18, 2)) FILTER (is_old), 0) AS old_sum,
           coalesce(sum(total_amount::DECIMAL(18, 2)) FILTER (is_new), 0) AS new_sum
    FROM sides
    JOIN zones AS p ON p.zone_id = pulocationid
    JOIN zones AS d ON d.zone_id = dolocationid
    GROUP BY ALL
)
SELECT revenue_zone, revenue_month, old_trips, new_trips, old_sum::DOUBLE AS old_total,
       new_sum::DOUBLE AS new_total, (new_sum - old_sum)::DOUBLE AS total_change
FROM figures
WHERE old_trips <> new_trips OR old_sum <> new_sum
