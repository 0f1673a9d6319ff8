WITH published AS (
    FROM feed_rows
    WHERE service_type = 'green' OR file_month NOT IN (SELECT file_month FROM newest_issues)
    UNION ALL BY NAME
    SELECT * EXCLUDE (issued_at)
             RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime),
           'yellow' AS service_type
    FROM newest_issues
),
differences AS (
    SELECT DISTINCT service_type, file_month, true AS differs
    FROM ((FROM feed_rows EXCEPT ALL FROM published) UNION ALL (FROM published EXCEPT ALL FROM feed_rows))
),
months AS (
    SELECT service_type, file_month,
           count(*) FILTER (is_archived) AS archived_rows,
           count(*) FILTER (NOT is_archived) AS published_rows,
           (sum(total_amount::DECIMAL(18, 2)) FILTER (is_archived))::DOUBLE AS archived_total,
           (sum(total_amount::DECIMAL(18, 2)) FILTER (NOT is_archived))::DOUBLE AS published_total
    FROM (SELECT *, true AS is_archived FROM feed_rows UNION ALL SELECT *, false FROM published)
    GROUP BY ALL
)
SELECT service_type, file_month,
       CASE WHEN archived_rows = 0 THEN 'not_archived'
            WHEN published_rows = 0 THEN 'not_published'
            WHEN differs THEN 'differs'
            ELSE 'matches' END AS status,
       archived_rows, published_rows, archived_total, published_total
FROM months
LEFT JOIN differences USING (service_type, file_month)
