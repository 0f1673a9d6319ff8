WITH counts AS (
    SELECT service_type, file_month, count(*) AS row_count,
           count(COLUMNS(* EXCLUDE (service_type, file_month))) AS '\0'
    FROM feed_rows
    GROUP BY service_type, file_month
)
SELECT service_type, file_month, column_name, row_count, row_count - filled AS null_count,
       null_count / row_count AS null_rate
FROM counts
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (service_type, file_month, row_count))))
WHERE service_type = 'green' OR column_name NOT IN ('ehail_fee', 'trip_type')
