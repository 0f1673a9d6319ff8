WITH files AS (
    SELECT DISTINCT service_type, file_month FROM trips
),
filed AS (
    SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS month, file_month,
           sum(total_amount::DECIMAL(18, 2)) AS total
    FROM trips
    GROUP BY ALL
),
later AS (
    SELECT own.service_type, own.month, own.delay,
           coalesce(on_time.total, 0) AS on_time,
           coalesce(late.total, 0) AS late,
           later_file.file_month IS NOT NULL AS is_delivered
    FROM (SELECT service_type, file_month AS month, unnest(range(1, 13)) AS delay FROM files) AS own
    LEFT JOIN files AS later_file
      ON later_file.service_type = own.service_type
     AND later_file.file_month = own.month + to_months(own.delay::INTEGER)
    LEFT JOIN filed AS on_time
      ON on_time.service_type = own.service_type AND on_time.month = own.month
     AND on_time.file_month = own.month
    LEFT JOIN filed AS late
      ON late.service_type = own.service_type AND late.month = own.month
     AND late.file_month = later_file.file_month
),
rates AS (
    SELECT service_type, delay, if(sum(on_time) > 0, sum(late) / sum(on_time), 0) AS rate
    FROM later
    WHERE is_delivered
    GROUP BY service_type, delay
),
forecast AS (
    SELECT service_type, month, count(*) FILTER (NOT is_delivered) AS files_awaited,
           coalesce(sum(on_time * rate) FILTER (NOT is_delivered), 0)::DOUBLE AS expected_late_total
    FROM later
    LEFT JOIN rates USING (service_type, delay)
    GROUP BY service_type, month
)
SELECT service_type, month::TIMESTAMP AS revenue_month,
       coalesce(sum(total) FILTER (month IS NULL OR file_month <= month), 0)::DOUBLE AS on_time_total,
       coalesce(sum(total) FILTER (file_month > month), 0)::DOUBLE AS late_total,
       files_awaited, expected_late_total
FROM filed
FULL JOIN forecast USING (service_type, month)
GROUP BY ALL
