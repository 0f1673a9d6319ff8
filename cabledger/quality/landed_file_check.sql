WITH verdicts AS (
    SELECT file_path,
           CASE WHEN line = header THEN 'repeated_header'
                WHEN len(texts) < len(declared) THEN 'too_few_fields'
                WHEN len(texts) > len(declared) THEN 'too_many_fields'
                WHEN bool_or(texts[place] IS NOT NULL
                             AND CASE declared_type WHEN 'int' THEN ints[place] IS NULL
                                                    WHEN 'double' THEN doubles[place] IS NULL
                                                    WHEN 'timestamp' THEN times[place] IS NULL END)
                THEN 'bad_value' END AS reason
    FROM csv_lines
    JOIN declared_columns USING (service_type)
    GROUP BY file_path, line_no, line, header, texts, declared
)
SELECT file_path, names = declared AS header_ok, count(verdicts.file_path) AS data_lines,
       count(*) FILTER (reason = 'repeated_header') AS repeated_header,
       count(*) FILTER (reason = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (reason = 'too_many_fields') AS too_many_fields,
       count(*) FILTER (reason = 'bad_value') AS bad_value,
       header_ok AND count(reason) * 100 <= data_lines * 5 AS loadable
FROM csv_files
LEFT JOIN verdicts USING (file_path)
GROUP BY file_path, names, declared
