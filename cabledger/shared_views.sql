-- Views that the SQL definitions of the named queries share.
WITH
-- Both feeds with all their columns.
feed_rows AS (
    SELECT * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime),
           'green' AS service_type
    FROM green_trips
    UNION ALL BY NAME
    SELECT * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime),
           'yellow' AS service_type
    FROM yellow_trips
),
trips AS (
    SELECT * EXCLUDE (ehail_fee, trip_type, file_month), file_month FROM feed_rows
),
zones AS (
    SELECT try_cast(locationid AS INTEGER) AS zone_id, *
    FROM zone_lookup
    WHERE regexp_full_match(locationid, '[+-]?[0-9]+')
),
-- Trips between known zones, with the names of both ends.
zoned_trips AS (
    SELECT trips.*,
           p.borough AS pickup_borough, p.zone AS pickup_zone, p.service_zone AS pickup_service_zone,
           d.borough AS dropoff_borough, d.zone AS dropoff_zone, d.service_zone AS dropoff_service_zone
    FROM trips
    JOIN zones AS p ON p.zone_id = pulocationid
    JOIN zones AS d ON d.zone_id = dolocationid
),
-- Trips picked up in their file month or the one before.
recent_trips AS (
    SELECT * FROM trips
    WHERE date_trunc('month', pickup_datetime) IN (file_month, file_month - INTERVAL 1 MONTH)
),
newest_issues AS (
    SELECT * FROM yellow_reissues QUALIFY issued_at = max(issued_at) OVER (PARTITION BY file_month)
),
newest_fetch AS (
    SELECT DISTINCT * EXCLUDE (fetched_at)
    FROM zone_lookup_fetches
    WHERE fetched_at = (SELECT max(fetched_at) FROM zone_lookup_fetches)
),
layouts (service_type, declared) AS (
    VALUES
    ('yellow', ['vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
                'trip_distance', 'ratecodeid', 'store_and_fwd_flag', 'pulocationid', 'dolocationid',
                'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
                'improvement_surcharge', 'total_amount', 'congestion_surcharge']),
    ('green', ['vendorid', 'lpep_pickup_datetime', 'lpep_dropoff_datetime', 'store_and_fwd_flag',
               'ratecodeid', 'pulocationid', 'dolocationid', 'passenger_count', 'trip_distance',
               'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'ehail_fee',
               'improvement_surcharge', 'total_amount', 'payment_type', 'trip_type',
               'congestion_surcharge'])
),
declared_columns AS (
    SELECT *,
           CASE WHEN column_name LIKE '%datetime' THEN 'timestamp'
                WHEN column_name LIKE '%flag' THEN 'string'
                WHEN regexp_matches(column_name, '(id|type|count)$') THEN 'int'
                ELSE 'double' END AS declared_type
    FROM (SELECT service_type, unnest(declared) AS column_name, generate_subscripts(declared, 1) AS place
          FROM layouts)
),
csv_files AS (
    SELECT file_path, service_type, declared, line AS header, string_split(lower(line), ',') AS names,
           (regexp_extract(file_path, '[0-9]{4}-[0-9]{2}') || '-01')::DATE AS file_month
    FROM trip_csv_lines
    JOIN layouts ON service_type = split_part(file_path, '/', 2)
    WHERE line_no = 1
),
-- Data lines, with their fields read as each type; null where a field is empty or does not fit.
csv_lines AS (
    SELECT *,
           [nullif(f, '') FOR f IN string_split(line, ',')] AS texts,
           [CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN try_cast(f AS INTEGER) END
            FOR f IN string_split(line, ',')] AS ints,
           [CASE WHEN regexp_full_match(f, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN try_cast(f AS DOUBLE) END
            FOR f IN string_split(line, ',')] AS doubles,
           [CASE WHEN strftime(try_cast(f AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f
                  AND length(f) = 19 AND f >= '0001' THEN try_cast(f AS TIMESTAMP) END
            FOR f IN string_split(line, ',')] AS times
    FROM trip_csv_lines
    JOIN csv_files USING (file_path)
    WHERE line_no > 1 AND line <> ''
),
-- Data lines as trips, once bound by declared position and once by their file's header.
csv_bindings AS (
    SELECT binding,
           ints[list_position(bound, 'vendorid')] AS vendorid,
           times[list_position(bound, 'pickup_datetime')] AS pickup_datetime,
           times[list_position(bound, 'dropoff_datetime')] AS dropoff_datetime,
           texts[list_position(bound, 'store_and_fwd_flag')] AS store_and_fwd_flag,
           ints[list_position(bound, 'ratecodeid')] AS ratecodeid,
           ints[list_position(bound, 'pulocationid')] AS pulocationid,
           ints[list_position(bound, 'dolocationid')] AS dolocationid,
           ints[list_position(bound, 'passenger_count')] AS passenger_count,
           doubles[list_position(bound, 'trip_distance')] AS trip_distance,
           doubles[list_position(bound, 'fare_amount')] AS fare_amount,
           doubles[list_position(bound, 'extra')] AS extra,
           doubles[list_position(bound, 'mta_tax')] AS mta_tax,
           doubles[list_position(bound, 'tip_amount')] AS tip_amount,
           doubles[list_position(bound, 'tolls_amount')] AS tolls_amount,
           doubles[list_position(bound, 'ehail_fee')] AS ehail_fee,
           doubles[list_position(bound, 'improvement_surcharge')] AS improvement_surcharge,
           doubles[list_position(bound, 'total_amount')] AS total_amount,
           ints[list_position(bound, 'payment_type')] AS payment_type,
           ints[list_position(bound, 'trip_type')] AS trip_type,
           doubles[list_position(bound, 'congestion_surcharge')] AS congestion_surcharge,
           service_type, file_month
    FROM (SELECT *, [regexp_replace(n, '^[tl]pep_', '') FOR n IN if(binding = 'header', names, declared)] AS bound
          FROM (SELECT *, unnest(['position', 'header']) AS binding FROM csv_lines))
),
csv_trips AS (
    SELECT * EXCLUDE (binding) FROM csv_bindings WHERE binding = 'position'
)
