WITH changes AS (
    SELECT n.locationid,
           CASE WHEN o.locationid IS NULL THEN 'inserted'
                WHEN n.borough IS DISTINCT FROM o.borough OR n.zone IS DISTINCT FROM o.zone
                  OR n.service_zone IS DISTINCT FROM o.service_zone THEN 'updated'
                ELSE 'unchanged' END AS merge_action,
           n.borough, n.zone, n.service_zone
    FROM newest_fetch AS n
    LEFT JOIN zone_lookup AS o ON o.locationid = n.locationid
    UNION ALL
    SELECT locationid, 'deleted', borough, zone, service_zone
    FROM zone_lookup
    WHERE locationid NOT IN (SELECT locationid FROM newest_fetch)
)
SELECT *, (SELECT count(*) FROM trips
           WHERE merge_action <> 'unchanged'
             AND locationid IN (pulocationid::VARCHAR, dolocationid::VARCHAR)) AS affected_trips
FROM changes
