WITH issues AS (
    SELECT file_month, issued_at, count(*) AS row_count,
           coalesce(sum(total_amount::DECIMAL(18, 2)), 0) AS total,
           list_sort(list(row(*COLUMNS(* EXCLUDE (file_month, issued_at))))) AS content
    FROM (FROM yellow_reissues
          UNION ALL BY NAME
          FROM yellow_trips WHERE file_month IN (SELECT file_month FROM yellow_reissues))
    GROUP BY file_month, issued_at
)
SELECT file_month, issued_at, row_count, total::DOUBLE AS total_amount,
       row_count - coalesce(lag(row_count) OVER in_order, 0) AS row_change,
       (total - coalesce(lag(total) OVER in_order, 0))::DOUBLE AS total_change,
       content IS DISTINCT FROM lag(content) OVER in_order AS is_changed
FROM issues
WINDOW in_order AS (PARTITION BY file_month ORDER BY issued_at NULLS FIRST)
QUALIFY issued_at IS NOT NULL
