WITH lookups AS (
    SELECT is_new, try_cast(locationid AS INTEGER) AS zone_id, zone
    FROM (SELECT false AS is_new, * FROM zone_lookup UNION ALL SELECT true, * FROM newest_fetch)
    WHERE regexp_full_match(locationid, '[+-]?[0-9]+')
),
figures AS (
    SELECT p.zone AS revenue_zone, date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month, service_type,
           count(*) FILTER (NOT p.is_new) AS old_trips,
           count(*) FILTER (p.is_new) AS new_trips,
           coalesce(sum(total_amount::DECIMAL(18, 2)) FILTER (NOT p.is_new), 0) AS old_sum,
           coalesce(sum(total_amount::DECIMAL(18, 2)) FILTER (p.is_new), 0) AS new_sum
    FROM trips
    JOIN lookups AS p ON p.zone_id = pulocationid
    JOIN lookups AS d ON d.zone_id = dolocationid AND d.is_new = p.is_new
    GROUP BY ALL
)
SELECT * EXCLUDE (old_sum, new_sum), old_sum::DOUBLE AS old_total, new_sum::DOUBLE AS new_total,
       (new_sum - old_sum)::DOUBLE AS total_change
FROM figures
WHERE old_trips <> new_trips OR old_sum <> new_sum
