SELECT 'raw_geolocation' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_geolocation)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_geolocation)) AS duplicate_rows FROM raw_geolocation
UNION ALL
SELECT 'raw_order_items' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items)) AS duplicate_rows FROM raw_order_items
UNION ALL
SELECT 'raw_order_payments' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_payments)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_payments)) AS duplicate_rows FROM raw_order_payments
