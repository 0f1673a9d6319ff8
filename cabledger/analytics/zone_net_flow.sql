WITH hours AS (
    SELECT locationid, date_trunc('hour', moment) AS hour_start,
           count(*) FILTER (arrives) AS arrivals, count(*) FILTER (NOT arrives) AS departures
    FROM (SELECT pulocationid AS locationid, pickup_datetime AS moment, false AS arrives FROM trips
          UNION ALL
          SELECT dolocationid, dropoff_datetime, true FROM trips)
    WHERE locationid IS NOT NULL AND moment IS NOT NULL
    GROUP BY ALL
)
SELECT *, arrivals - departures AS net_flow,
       (sum(arrivals - departures) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start))::BIGINT
           AS day_balance
FROM hours
