SELECT pickup_zone AS revenue_zone, date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month, service_type,
       (SELECT count(*) FROM zone_lookup WHERE zone IS NOT DISTINCT FROM pickup_zone) AS zone_ids,
       count(*) AS trips,
       count(*) FILTER (leaves) AS leaving_trips,
       sum(total)::DOUBLE AS reported_total,
       (sum(total) FILTER (leaves))::DOUBLE AS leaving_total,
       CASE WHEN reported_total > 0 THEN coalesce(leaving_total, 0) / reported_total END AS leaving_share
FROM (SELECT *, total_amount::DECIMAL(18, 2) AS total, pickup_borough IS DISTINCT FROM dropoff_borough AS leaves
      FROM zoned_trips)
GROUP BY pickup_zone, revenue_month, service_type
