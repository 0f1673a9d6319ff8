SELECT service_type, vendorid, pickup_datetime, pulocationid, dolocationid, total_amount, file_month,
       (SELECT min(charge.file_month)
        FROM trips AS charge
        WHERE charge.total_amount = -reversal.total_amount
          AND charge.service_type = reversal.service_type
          AND charge.pickup_datetime = reversal.pickup_datetime
          AND charge.vendorid IS NOT DISTINCT FROM reversal.vendorid
          AND charge.pulocationid IS NOT DISTINCT FROM reversal.pulocationid
          AND charge.dolocationid IS NOT DISTINCT FROM reversal.dolocationid
          AND charge.file_month BETWEEN reversal.file_month - INTERVAL 2 MONTH AND reversal.file_month
       ) AS charge_file_month
FROM trips AS reversal
WHERE total_amount < 0 AND pickup_datetime IS NOT NULL
