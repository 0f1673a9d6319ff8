SELECT file_month, * EXCLUDE (file_month, issued_at),
       count(*) - count(issued_at) AS old_copies, count(issued_at) AS new_copies
FROM (
    SELECT * FROM newest_issues
    UNION ALL BY NAME
    SELECT * FROM yellow_trips WHERE file_month IN (SELECT file_month FROM newest_issues)
)
GROUP BY ALL
HAVING old_copies <> new_copies
