SELECT yellow_trips.* EXCLUDE (file_month), borough AS prefix_borough, zone AS prefix_zone, service_zone
FROM yellow_trips
JOIN zones ON zone_id = pulocationid
