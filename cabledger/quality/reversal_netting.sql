SELECT *, least(charges, reversals) AS cancelled, greatest(reversals - charges, 0) AS orphans,
       (amount::DECIMAL(18, 2) * (charges - reversals))::DOUBLE AS net_amount
FROM (
    SELECT service_type, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
           abs(total_amount) AS amount, count(*) FILTER (total_amount > 0) AS charges,
           count(*) FILTER (total_amount < 0) AS reversals
    FROM trips
    GROUP BY ALL
)
WHERE reversals > 0
