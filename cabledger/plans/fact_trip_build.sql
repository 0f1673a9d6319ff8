SELECT * EXCLUDE (pulocationid, dolocationid, file_month) FROM zoned_trips
