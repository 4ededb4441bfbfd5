s_orders AS (
    SELECT order_id, customer_id,
           NULLIF(NULLIF(NULLIF(order_status, ''), 'NULL'), 'null') AS order_status,
           CAST(NULLIF(NULLIF(NULLIF(order_purchase_timestamp, ''), 'NULL'), 'null') AS TIMESTAMP) AS order_purchase_timestamp,
           CAST(NULLIF(NULLIF(NULLIF(order_approved_at, ''), 'NULL'), 'null') AS TIMESTAMP) AS order_approved_at,
           CAST(NULLIF(NULLIF(NULLIF(order_delivered_carrier_date, ''), 'NULL'), 'null') AS TIMESTAMP) AS order_delivered_carrier_date,
           CAST(NULLIF(NULLIF(NULLIF(order_delivered_customer_date, ''), 'NULL'), 'null') AS TIMESTAMP) AS order_delivered_customer_date,
           CAST(NULLIF(NULLIF(NULLIF(order_estimated_delivery_date, ''), 'NULL'), 'null') AS TIMESTAMP) AS order_estimated_delivery_date
    FROM raw_orders),
s_customers AS (
    SELECT customer_id,
           NULLIF(NULLIF(NULLIF(customer_unique_id, ''), 'NULL'), 'null') AS customer_unique_id,
           NULLIF(NULLIF(NULLIF(customer_zip_code_prefix, ''), 'NULL'), 'null') AS customer_zip_code_prefix,
           NULLIF(NULLIF(NULLIF(customer_city, ''), 'NULL'), 'null') AS customer_city,
           NULLIF(NULLIF(NULLIF(customer_state, ''), 'NULL'), 'null') AS customer_state
    FROM raw_customers),
s_geo AS (
    SELECT NULLIF(NULLIF(NULLIF(geolocation_zip_code_prefix, ''), 'NULL'), 'null') AS zip,
           CAST(NULLIF(NULLIF(NULLIF(geolocation_lat, ''), 'NULL'), 'null') AS DOUBLE) AS lat,
           CAST(NULLIF(NULLIF(NULLIF(geolocation_lng, ''), 'NULL'), 'null') AS DOUBLE) AS lng
    FROM raw_geolocation),
s_items AS (
    SELECT order_id, CAST(order_item_id AS INTEGER) AS order_item_id, product_id, seller_id,
           CAST(NULLIF(NULLIF(NULLIF(shipping_limit_date, ''), 'NULL'), 'null') AS TIMESTAMP) AS shipping_limit_date,
           CAST(NULLIF(NULLIF(NULLIF(price, ''), 'NULL'), 'null') AS DOUBLE) AS price,
           CAST(NULLIF(NULLIF(NULLIF(freight_value, ''), 'NULL'), 'null') AS DOUBLE) AS freight_value
    FROM raw_order_items),
s_payments AS (
    SELECT order_id, CAST(payment_sequential AS INTEGER) AS payment_sequential,
           NULLIF(NULLIF(NULLIF(payment_type, ''), 'NULL'), 'null') AS payment_type,
           CAST(NULLIF(NULLIF(NULLIF(payment_installments, ''), 'NULL'), 'null') AS INTEGER) AS payment_installments,
           CAST(NULLIF(NULLIF(NULLIF(payment_value, ''), 'NULL'), 'null') AS DOUBLE) AS payment_value
    FROM raw_order_payments),
s_reviews AS (
    SELECT review_id, order_id,
           CAST(NULLIF(NULLIF(NULLIF(review_score, ''), 'NULL'), 'null') AS DOUBLE) AS review_score,
           NULLIF(NULLIF(NULLIF(review_comment_message, ''), 'NULL'), 'null') AS review_comment_message,
           CAST(NULLIF(NULLIF(NULLIF(review_creation_date, ''), 'NULL'), 'null') AS TIMESTAMP) AS review_creation_date,
           CAST(NULLIF(NULLIF(NULLIF(review_answer_timestamp, ''), 'NULL'), 'null') AS TIMESTAMP) AS review_answer_timestamp
    FROM raw_order_reviews),
s_products AS (
    SELECT product_id,
           NULLIF(NULLIF(NULLIF(product_category_name, ''), 'NULL'), 'null') AS product_category_name,
           CAST(NULLIF(NULLIF(NULLIF(product_photos_qty, ''), 'NULL'), 'null') AS INTEGER) AS product_photos_qty,
           CAST(NULLIF(NULLIF(NULLIF(product_weight_g, ''), 'NULL'), 'null') AS DOUBLE) AS product_weight_g,
           CAST(NULLIF(NULLIF(NULLIF(product_length_cm, ''), 'NULL'), 'null') AS DOUBLE) AS product_length_cm,
           CAST(NULLIF(NULLIF(NULLIF(product_height_cm, ''), 'NULL'), 'null') AS DOUBLE) AS product_height_cm,
           CAST(NULLIF(NULLIF(NULLIF(product_width_cm, ''), 'NULL'), 'null') AS DOUBLE) AS product_width_cm
    FROM raw_products),
s_translation AS (
    SELECT product_category_name,
           NULLIF(NULLIF(NULLIF(product_category_name_english, ''), 'NULL'), 'null') AS product_category_name_english
    FROM raw_category_translation),
s_products_m AS (
    SELECT p.*, t.product_category_name_english,
           product_length_cm * product_height_cm * product_width_cm AS product_volume_cm3,
           CASE WHEN product_length_cm * product_height_cm * product_width_cm <> 0
                THEN product_weight_g / (product_length_cm * product_height_cm * product_width_cm) END AS product_density_g_cm3,
           CASE WHEN product_length_cm * product_height_cm * product_width_cm < 1000 THEN 'Small'
                WHEN product_length_cm * product_height_cm * product_width_cm < 10000 THEN 'Medium' ELSE 'Large' END AS product_dimension_category,
           CASE WHEN product_weight_g < 500 THEN 'Light' WHEN product_weight_g < 2000 THEN 'Medium' ELSE 'Heavy' END AS product_weight_category,
           CASE WHEN product_weight_g < 500 AND product_length_cm * product_height_cm * product_width_cm < 1000 THEN 'Small Parcel'
                WHEN product_weight_g < 2000 AND product_length_cm * product_height_cm * product_width_cm < 10000 THEN 'Medium Parcel'
                WHEN product_weight_g < 5000 THEN 'Large Parcel' ELSE 'Oversized' END AS shipping_size_class
    FROM s_products p
    LEFT JOIN (SELECT product_category_name, min(product_category_name_english) AS product_category_name_english
               FROM s_translation GROUP BY product_category_name) t
      ON p.product_category_name = t.product_category_name)
