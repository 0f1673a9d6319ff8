WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY fetched_at) AS fetch_no
    FROM (SELECT DISTINCT * FROM zone_lookup_fetches)
),
runs AS (
    SELECT locationid, borough, zone, service_zone,
           min(fetched_at) AS valid_from, max(fetched_at) AS last_seen
    FROM (SELECT *, fetch_no - row_number() OVER (PARTITION BY locationid, borough, zone, service_zone
                                                  ORDER BY fetch_no) AS run
          FROM numbered)
    GROUP BY locationid, borough, zone, service_zone, run
)
SELECT locationid,
       (row_number() OVER (PARTITION BY locationid ORDER BY valid_from))::INTEGER AS version_no,
       borough, zone, service_zone, valid_from,
       (SELECT min(fetched_at) FROM zone_lookup_fetches WHERE fetched_at > last_seen) AS valid_to
FROM runs
