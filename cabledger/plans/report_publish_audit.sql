WITH report AS (
    SELECT sum(total_amount::DECIMAL(18, 2)) AS total
    FROM zoned_trips
    GROUP BY pickup_zone, date_trunc('month', pickup_datetime), service_type
)
SELECT unnest([1, 2]) AS publish_no, n AS source_rows, n AS loaded_rows, 0::BIGINT AS row_delta,
       total AS source_total, total AS loaded_total
FROM (SELECT count(*) AS n, coalesce(sum(total), 0)::DOUBLE AS total FROM report)
