WITH quartiles AS (
    SELECT service_type, pulocationid, dolocationid,
           fares[ceil(len(fares) / 4)::BIGINT] AS q1, fares[ceil(3 * len(fares) / 4)::BIGINT] AS q3
    FROM (SELECT service_type, pulocationid, dolocationid,
                 list_sort(list(fare_amount::DECIMAL(18, 2))) AS fares
          FROM trips WHERE fare_amount > 0 GROUP BY ALL)
    WHERE len(fares) >= 10
)
SELECT service_type, pulocationid, dolocationid, pickup_datetime, fare_amount,
       q1::DOUBLE AS q1, q3::DOUBLE AS q3
FROM trips
JOIN quartiles USING (service_type, pulocationid, dolocationid)
WHERE fare_amount > 0
  AND fare_amount::DECIMAL(18, 2) NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
