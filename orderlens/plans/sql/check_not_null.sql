SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL OR order_id IN ('', 'NULL', 'null')) AS null_rows FROM raw_orders
UNION ALL
SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL OR customer_id IN ('', 'NULL', 'null')) AS null_rows FROM raw_orders
UNION ALL
SELECT 'order_status' AS column_name, count(*) FILTER (WHERE order_status IS NULL OR order_status IN ('', 'NULL', 'null')) AS null_rows FROM raw_orders
UNION ALL
SELECT 'order_purchase_timestamp' AS column_name, count(*) FILTER (WHERE order_purchase_timestamp IS NULL OR order_purchase_timestamp IN ('', 'NULL', 'null')) AS null_rows FROM raw_orders
UNION ALL
SELECT 'order_approved_at' AS column_name, count(*) FILTER (WHERE order_approved_at IS NULL OR order_approved_at IN ('', 'NULL', 'null')) AS null_rows FROM raw_orders
UNION ALL
SELECT 'order_delivered_carrier_date' AS column_name, count(*) FILTER (WHERE order_delivered_carrier_date IS NULL OR order_delivered_carrier_date IN ('', 'NULL', 'null')) AS null_rows FROM raw_orders
UNION ALL
SELECT 'order_delivered_customer_date' AS column_name, count(*) FILTER (WHERE order_delivered_customer_date IS NULL OR order_delivered_customer_date IN ('', 'NULL', 'null')) AS null_rows FROM raw_orders
UNION ALL
SELECT 'order_estimated_delivery_date' AS column_name, count(*) FILTER (WHERE order_estimated_delivery_date IS NULL OR order_estimated_delivery_date IN ('', 'NULL', 'null')) AS null_rows FROM raw_orders
