WITH stored AS (
    SELECT service_type, column_name, declared_type AS column_type, NULL::DATE AS added_in
    FROM declared_columns
    WHERE service_type IN (SELECT service_type FROM csv_files)
    UNION ALL
    SELECT service_type, name, 'string', min(file_month)
    FROM (SELECT *, unnest(names) AS name FROM csv_files)
    WHERE name <> '' AND NOT list_contains(declared, name)
    GROUP BY service_type, name
),
cells AS (
    SELECT service_type, column_name, list_position(names, column_name) AS place,
           CASE column_type WHEN 'int' THEN ints[place]::VARCHAR
                            WHEN 'double' THEN if(doubles[place] = 0, '0', doubles[place]::VARCHAR)
                            WHEN 'timestamp' THEN times[place]::VARCHAR
                            ELSE texts[place] END AS cell
    FROM csv_lines
    JOIN stored USING (service_type)
),
counted AS (
    SELECT service_type, column_name, count(*) AS n, count(cell) AS filled, count(DISTINCT cell) AS kinds
    FROM cells
    GROUP BY ALL
)
SELECT service_type, column_name, column_type, added_in,
       count(*) FILTER (NOT list_contains(names, column_name)) AS files_without,
       coalesce(n, 0) AS row_count, coalesce(filled, 0) AS value_count, coalesce(kinds, 0) AS distinct_values
FROM stored
JOIN csv_files USING (service_type)
LEFT JOIN counted USING (service_type, column_name)
GROUP BY ALL
