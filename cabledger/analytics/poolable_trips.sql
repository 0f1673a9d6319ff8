WITH rides AS (
    SELECT DISTINCT service_type, pickup_datetime, dropoff_datetime, pulocationid, dolocationid
    FROM trips
    WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
      AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
),
partnered AS (
    SELECT *, count(*) OVER (
                  PARTITION BY pulocationid, dolocationid ORDER BY pickup_datetime
                  RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 300 SECOND FOLLOWING
              ) - 1 AS partners
    FROM rides
)
SELECT pulocationid, date_trunc('month', pickup_datetime)::TIMESTAMP AS pickup_month, count(*) AS rides,
       count(*) FILTER (partners > 0) AS poolable_rides, max(partners) AS max_partners
FROM partnered
GROUP BY ALL
