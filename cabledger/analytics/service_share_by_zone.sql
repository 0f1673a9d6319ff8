SELECT locationid, borough, zone,
       count(*) FILTER (service_type = 'yellow') AS yellow_pickups,
       count(*) FILTER (service_type = 'green') AS green_pickups,
       coalesce(sum(total_amount::DECIMAL(18, 2)) FILTER (service_type = 'yellow'), 0)::DOUBLE AS yellow_revenue,
       coalesce(sum(total_amount::DECIMAL(18, 2)) FILTER (service_type = 'green'), 0)::DOUBLE AS green_revenue,
       avg((service_type = 'green')::INTEGER) AS green_share
FROM zone_lookup
LEFT JOIN trips ON locationid = pulocationid::VARCHAR
GROUP BY ALL
