WITH reported AS (
    SELECT zone_id, borough, zone, count(pulocationid) AS trips,
           coalesce(sum(total_amount::DECIMAL(18, 2)), 0) AS total
    FROM zones
    LEFT JOIN zoned_trips ON pulocationid = zone_id
    WHERE zone_id IS NOT NULL
    GROUP BY ALL
),
names AS (
    SELECT zone AS name, count(*) AS ids, count(DISTINCT borough) AS boroughs, sum(total) AS name_total,
           count(*) OVER (PARTITION BY lower(trim(zone, ' '))) AS spellings
    FROM reported
    GROUP BY zone
)
SELECT zone_id AS locationid, borough, zone,
       concat_ws(',', if(zone IS NULL, 'unnamed', NULL), if(ids > 1, 'shared', NULL),
                 if(boroughs > 1, 'across_boroughs', NULL), if(spellings > 1, 'respelled', NULL)) AS conflicts,
       trips, total::DOUBLE AS total_amount,
       CASE WHEN name_total > 0 THEN total::DOUBLE / name_total::DOUBLE END AS name_share
FROM reported
JOIN names ON name IS NOT DISTINCT FROM zone
WHERE conflicts <> ''
