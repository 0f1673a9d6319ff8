WITH fields AS (
    SELECT file_path, line_no, service_type, column_name, declared_type, place,
           texts[place] IS NOT NULL AS is_present,
           is_present AND CASE declared_type WHEN 'int' THEN ints[place] IS NULL
                                             WHEN 'double' THEN doubles[place] IS NULL
                                             WHEN 'timestamp' THEN times[place] IS NULL
                                             ELSE false END AS is_bad
    FROM csv_lines
    JOIN declared_columns USING (service_type)
),
misfits AS (
    SELECT file_path, line_no, arg_min(column_name, place) AS leftmost FROM fields WHERE is_bad GROUP BY ALL
)
SELECT file_path, line_no,
       CASE WHEN line = header THEN 'repeated_header'
            WHEN len(texts) < len(declared) THEN 'too_few_fields'
            WHEN len(texts) > len(declared) THEN 'too_many_fields'
            WHEN leftmost IS NOT NULL THEN 'bad_value' END AS reason,
       CASE WHEN reason = 'bad_value' THEN leftmost END AS bad_column,
       line
FROM csv_lines
LEFT JOIN misfits USING (file_path, line_no)
WHERE reason IS NOT NULL
