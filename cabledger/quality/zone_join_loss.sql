WITH judged AS (
    SELECT trips.*,
           CASE WHEN pulocationid IS NULL THEN 'null_pickup' WHEN p.zone_id IS NULL THEN 'unknown_pickup'
                WHEN dolocationid IS NULL THEN 'null_dropoff' WHEN d.zone_id IS NULL THEN 'unknown_dropoff'
           END AS reason
    FROM trips
    LEFT JOIN zones AS p ON p.zone_id = pulocationid
    LEFT JOIN zones AS d ON d.zone_id = dolocationid
)
SELECT service_type, reason,
       CASE reason WHEN 'unknown_pickup' THEN pulocationid WHEN 'unknown_dropoff' THEN dolocationid END
           AS locationid,
       count(*) AS trips, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_amount
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
