WITH RECURSIVE points AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id,
           dense_rank() OVER (ORDER BY service_type, vendorid, pulocationid, dolocationid,
                                       trip_distance, total_amount) AS family
    FROM (SELECT service_type, vendorid, pulocationid, dolocationid, trip_distance, total_amount,
                 pickup_datetime, dropoff_datetime, count(*) AS copies
          FROM trips
          WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
          GROUP BY ALL)
),
links AS MATERIALIZED (
    SELECT p.id AS a, q.id AS b
    FROM points AS p
    JOIN points AS q ON p.family = q.family AND p.id <> q.id
    WHERE abs(epoch(p.pickup_datetime - q.pickup_datetime)) <= 60
      AND abs(epoch(p.dropoff_datetime - q.dropoff_datetime)) <= 60
),
reach (a, b) AS (
    SELECT a, b FROM links
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT service_type, vendorid, pulocationid, dolocationid, trip_distance, total_amount,
       min(pickup_datetime) AS first_pickup,
       first(dropoff_datetime ORDER BY pickup_datetime, dropoff_datetime) AS first_dropoff,
       max(pickup_datetime) AS last_pickup, sum(copies)::BIGINT AS records
FROM points
JOIN (SELECT a AS id, min(b) AS root FROM reach GROUP BY a) USING (id)
GROUP BY service_type, vendorid, pulocationid, dolocationid, trip_distance, total_amount, root
