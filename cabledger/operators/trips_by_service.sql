SELECT service_type, count(*) AS trips FROM trips GROUP BY ALL
