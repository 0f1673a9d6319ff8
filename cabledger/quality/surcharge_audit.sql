WITH charges AS (
    SELECT service_type, vendorid, date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
           surcharge, amount::DECIMAL(18, 2) AS charged,
           row(service_type, revenue_month, isodow(pickup_datetime) > 5, hour(pickup_datetime), ratecodeid,
               pickup_service_zone, dropoff_service_zone, surcharge) AS occasion,
           row(service_type, revenue_month, ratecodeid, surcharge) AS wider
    FROM zoned_trips
    UNPIVOT (amount FOR surcharge IN (extra, mta_tax, improvement_surcharge, congestion_surcharge))
    WHERE pickup_datetime IS NOT NULL AND fare_amount > 0
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY occasion) AS like_trips,
           count(*) OVER (PARTITION BY occasion, charged) AS charged_alike,
           count(*) OVER (PARTITION BY wider) AS wider_trips,
           count(*) OVER (PARTITION BY wider, charged) AS wider_alike
    FROM charges
),
judged AS (
    SELECT *, charged - coalesce(
        max(charged) FILTER (like_trips >= 5 AND charged_alike * 2 > like_trips) OVER (PARTITION BY occasion),
        max(charged) FILTER (wider_trips >= 5 AND wider_alike > 0.9 * wider_trips) OVER (PARTITION BY wider)
    ) AS excess
    FROM counted
)
SELECT service_type, vendorid, revenue_month, surcharge, count(excess) AS judged_trips,
       count(*) - count(excess) AS unjudged_trips,
       count(*) FILTER (excess > 0) AS overcharged_trips,
       count(*) FILTER (excess < 0) AS undercharged_trips,
       sum(greatest(excess, 0))::DOUBLE AS overcharged_amount,
       sum(greatest(-excess, 0))::DOUBLE AS undercharged_amount
FROM judged
GROUP BY ALL
