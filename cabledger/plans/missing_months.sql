SELECT service_type, (DATE '2021-07-01' - to_months(back::INTEGER))::DATE AS file_month,
       back::INTEGER AS months_back
FROM (SELECT service_type, unnest(range(6)) AS back FROM layouts) AS wanted
WHERE NOT EXISTS (
    SELECT 1 FROM trips
    WHERE trips.service_type = wanted.service_type
      AND trips.file_month = DATE '2021-07-01' - to_months(back::INTEGER)
)
