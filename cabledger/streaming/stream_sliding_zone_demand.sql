SELECT pulocationid, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS pickups,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_amount
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45]))
                AS window_start
      FROM recent_trips)
WHERE pulocationid IS NOT NULL
GROUP BY ALL
