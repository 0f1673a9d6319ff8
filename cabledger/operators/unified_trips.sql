SELECT * EXCLUDE (file_month) FROM trips
