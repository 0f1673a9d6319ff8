SELECT * EXCLUDE (file_month), min(file_month) AS file_month FROM recent_trips GROUP BY ALL
