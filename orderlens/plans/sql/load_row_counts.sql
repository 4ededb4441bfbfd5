SELECT 'raw_customers' AS table_name, count(*) AS row_count FROM raw_customers
UNION ALL
SELECT 'raw_geolocation' AS table_name, count(*) AS row_count FROM raw_geolocation
UNION ALL
SELECT 'raw_orders' AS table_name, count(*) AS row_count FROM raw_orders
UNION ALL
SELECT 'raw_order_items' AS table_name, count(*) AS row_count FROM raw_order_items
UNION ALL
SELECT 'raw_order_payments' AS table_name, count(*) AS row_count FROM raw_order_payments
UNION ALL
SELECT 'raw_order_reviews' AS table_name, count(*) AS row_count FROM raw_order_reviews
UNION ALL
SELECT 'raw_products' AS table_name, count(*) AS row_count FROM raw_products
UNION ALL
SELECT 'raw_sellers' AS table_name, count(*) AS row_count FROM raw_sellers
UNION ALL
SELECT 'raw_category_translation' AS table_name, count(*) AS row_count FROM raw_category_translation
