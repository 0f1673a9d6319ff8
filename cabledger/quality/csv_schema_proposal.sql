WITH named AS (
    SELECT file_path, service_type, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM csv_files
)
SELECT service_type, column_name, count(DISTINCT file_path) AS files, count(texts[place]) AS value_count,
       CASE WHEN value_count = 0 THEN 'string'
            WHEN count(ints[place]) >= 0.95 * value_count THEN 'int'
            WHEN count(doubles[place]) >= 0.95 * value_count THEN 'double'
            WHEN count(times[place]) >= 0.95 * value_count THEN 'timestamp'
            ELSE 'string' END AS proposed_type
FROM named
LEFT JOIN csv_lines USING (file_path, service_type)
GROUP BY service_type, column_name
