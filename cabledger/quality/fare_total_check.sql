WITH gaps AS (
    SELECT *, total_amount::DECIMAL(18, 2) - list_sum([0, fare_amount, extra, mta_tax, tip_amount,
              tolls_amount, improvement_surcharge, congestion_surcharge, ehail_fee]::DECIMAL(18, 2)[]) AS gap
    FROM feed_rows
)
SELECT service_type, vendorid, file_month, count(*) AS trips,
       count(*) FILTER (total_amount IS NULL) AS no_total, count(*) FILTER (gap <> 0) AS mismatched,
       count(*) FILTER (gap <> 0 AND gap = -congestion_surcharge::DECIMAL(18, 2)) AS surcharge_left_out,
       coalesce(sum(gap), 0)::DOUBLE AS net_gap, coalesce(sum(abs(gap)), 0)::DOUBLE AS absolute_gap
FROM gaps
GROUP BY ALL
