SELECT * FROM newest_issues
UNION ALL BY NAME
SELECT * FROM yellow_trips WHERE file_month NOT IN (SELECT file_month FROM newest_issues)
