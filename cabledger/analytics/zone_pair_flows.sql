SELECT pulocationid, dolocationid, pickup_zone, dropoff_zone, count(*) AS trips,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS origin_share,
       (row_number() OVER (PARTITION BY pulocationid ORDER BY count(*) DESC, dolocationid))::INTEGER
           AS destination_rank
FROM zoned_trips
GROUP BY 1, 2, 3, 4
