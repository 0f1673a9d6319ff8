SELECT tpep_pickup_datetime, tpep_pickup_datetime AS pickup_datetime_copy, pulocationid, dolocationid
FROM yellow_trips
WHERE vendorid = 2
