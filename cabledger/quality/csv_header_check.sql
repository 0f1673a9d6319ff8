SELECT file_path, names = declared AS header_ok,
       coalesce(array_to_string([n FOR n IN declared IF NOT list_contains(names, n)], ','), '')
           AS missing_columns,
       coalesce(array_to_string([n FOR n IN names IF NOT list_contains(declared, n)], ','), '')
           AS extra_columns,
       coalesce(array_to_string([n FOR n IN declared IF list_contains(names, n)
                                 AND names[list_position(declared, n)] IS DISTINCT FROM n], ','), '')
           AS misplaced_columns,
       (SELECT count(*) FROM trip_csv_lines AS lines
        WHERE lines.file_path = csv_files.file_path AND line_no > 1 AND line <> '') AS data_lines
FROM csv_files
