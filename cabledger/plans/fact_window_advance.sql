SELECT service_type, file_month,
       CASE file_month WHEN DATE '2020-09-01' THEN 'retired'
                       WHEN DATE '2021-03-01' THEN 'added' ELSE 'kept' END AS action,
       count(*) FILTER (file_month < DATE '2021-03-01') AS rows_before,
       count(*) FILTER (file_month > DATE '2020-09-01') AS rows_after,
       (sum(total_amount::DECIMAL(18, 2)) FILTER (file_month > DATE '2020-09-01'))::DOUBLE AS total_after
FROM zoned_trips
WHERE file_month BETWEEN DATE '2020-09-01' AND DATE '2021-03-01'
GROUP BY ALL
