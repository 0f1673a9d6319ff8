SELECT (row_number() OVER (ORDER BY tpep_pickup_datetime NULLS LAST, pulocationid NULLS LAST,
                                    dolocationid NULLS LAST))::INTEGER AS row_no,
       tpep_pickup_datetime, pulocationid, dolocationid
FROM yellow_trips
WHERE vendorid = 2
QUALIFY row_no <= 4
