WITH moments AS (
    SELECT pulocationid, pickup_datetime, count(*) AS pickups,
           pickup_datetime - lag(pickup_datetime) OVER (PARTITION BY pulocationid ORDER BY pickup_datetime) AS pause
    FROM recent_trips
    WHERE pulocationid IS NOT NULL
    GROUP BY pulocationid, pickup_datetime
)
SELECT pulocationid, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       sum(pickups)::BIGINT AS pickups
FROM (SELECT *, count(*) FILTER (epoch(pause) > 900) OVER (PARTITION BY pulocationid ORDER BY pickup_datetime)
                AS spell
      FROM moments)
GROUP BY pulocationid, spell
HAVING sum(pickups) >= 3
