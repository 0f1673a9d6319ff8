SELECT * EXCLUDE (service_type)
         RENAME (pickup_datetime AS lpep_pickup_datetime, dropoff_datetime AS lpep_dropoff_datetime)
FROM csv_trips
WHERE service_type = 'green'
