WITH fields AS (
    SELECT file_path, line_no, service_type, column_name, declared_type, place,
           texts[place] IS NOT NULL AS is_present,
           is_present AND CASE declared_type WHEN 'int' THEN ints[place] IS NULL
                                             WHEN 'double' THEN doubles[place] IS NULL
                                             WHEN 'timestamp' THEN times[place] IS NULL
                                             ELSE false END AS is_bad
    FROM csv_lines
    JOIN declared_columns USING (service_type)
)
SELECT service_type, column_name, declared_type, count(*) FILTER (is_present) AS non_null,
       count(*) FILTER (is_bad) AS bad, count(DISTINCT file_path) FILTER (is_bad) AS bad_files
FROM fields
GROUP BY ALL
