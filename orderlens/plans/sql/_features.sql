f_items AS (
    SELECT i.*, p.product_category_name, p.product_category_name_english, p.product_weight_g,
           p.product_photos_qty, p.product_volume_cm3, p.product_density_g_cm3,
           p.product_dimension_category, p.product_weight_category, p.shipping_size_class
    FROM s_items i LEFT JOIN s_products_m p ON i.product_id = p.product_id),
f_item_agg AS (
    SELECT order_id, count(*) AS total_order_volume, count(DISTINCT product_id) AS total_products,
           count(DISTINCT seller_id) AS total_sellers, sum(price) AS total_order_value,
           sum(freight_value) AS order_shipping_cost, sum(price + freight_value) AS total_order_revenue,
           avg(price) AS average_item_value,
           count(DISTINCT product_category_name) AS distinct_product_categories,
           avg(product_weight_g) AS avg_product_weight_g, max(product_weight_g) AS max_product_weight_g,
           avg(product_volume_cm3) AS avg_product_volume_cm3, max(product_volume_cm3) AS max_product_volume_cm3,
           avg(product_density_g_cm3) AS avg_product_density_g_cm3,
           avg(product_photos_qty) AS avg_product_photos_qty,
           CAST(max(product_photos_qty) AS DOUBLE) AS max_product_photos_qty,
           avg(CASE WHEN product_weight_category = 'Heavy' THEN 1.0 ELSE 0.0 END)::DOUBLE AS heavy_product_ratio,
           avg(CASE WHEN product_dimension_category = 'Large' THEN 1.0 ELSE 0.0 END)::DOUBLE AS large_product_ratio,
           avg(CASE WHEN shipping_size_class = 'Oversized' THEN 1.0 ELSE 0.0 END)::DOUBLE AS oversized_product_ratio
    FROM f_items GROUP BY order_id),
f_dominant AS (
    SELECT order_id, product_category_name_english AS dominant_product_category_english
    FROM (SELECT order_id, product_category_name_english,
                 row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC,
                                    product_category_name_english ASC) AS rn
          FROM f_items WHERE product_category_name_english IS NOT NULL
          GROUP BY order_id, product_category_name_english)
    WHERE rn = 1),
f_dearest AS (
    SELECT order_id, CASE WHEN price IS NOT NULL THEN product_category_name_english END
               AS most_expensive_product_category_english
    FROM (SELECT order_id, price, product_category_name_english,
                 row_number() OVER (PARTITION BY order_id ORDER BY price DESC NULLS LAST,
                                    order_item_id ASC) AS rn
          FROM f_items)
    WHERE rn = 1),
f_pay AS (
    SELECT order_id, count(*) AS payment_count,
           sum(CAST(payment_installments AS BIGINT)) AS total_payment_installments,
           sum(payment_value) AS total_payment_value
    FROM s_payments GROUP BY order_id),
f_pay_type AS (
    SELECT order_id, payment_type
    FROM (SELECT order_id, payment_type,
                 row_number() OVER (PARTITION BY order_id ORDER BY payment_value DESC NULLS LAST,
                                    payment_sequential ASC) AS rn
          FROM s_payments)
    WHERE rn = 1),
f_rev AS (
    SELECT order_id,
           round(CAST(CAST(avg(review_score) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS average_review_score
    FROM s_reviews GROUP BY order_id),
f_geo AS (SELECT zip, avg(lat) AS customer_lat, avg(lng) AS customer_lng FROM s_geo GROUP BY zip),
features AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
           o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
           CASE WHEN date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                               CAST(o.order_delivered_customer_date AS DATE)) > 0 THEN 1 ELSE 0 END AS is_late_order,
           CAST(date_diff('hour', date_trunc('hour', o.order_purchase_timestamp),
                          date_trunc('hour', o.order_approved_at)) AS DOUBLE) AS order_approval_efficiency_hours,
           CAST(date_diff('day', CAST(o.order_approved_at AS DATE),
                          CAST(o.order_delivered_customer_date AS DATE)) AS DOUBLE) AS order_delivery_efficiency_days,
           CAST(date_diff('day', CAST(o.order_delivered_carrier_date AS DATE),
                          CAST(o.order_delivered_customer_date AS DATE)) AS DOUBLE) AS order_shipping_days,
           CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                          CAST(o.order_delivered_customer_date AS DATE)) AS DOUBLE) AS delivery_delayed_days,
           c.customer_city, c.customer_state, g.customer_lat, g.customer_lng,
           ia.total_products, ia.total_order_volume, ia.total_sellers, ia.total_order_value,
           ia.order_shipping_cost, ia.total_order_revenue, ia.average_item_value,
           fp.payment_count, fp.total_payment_installments, pt.payment_type, fp.total_payment_value,
           CASE WHEN ia.order_id IS NOT NULL THEN fp.total_payment_value - ia.total_order_revenue END AS payment_difference,
           ia.distinct_product_categories, d.dominant_product_category_english,
           e.most_expensive_product_category_english,
           ia.avg_product_weight_g, ia.max_product_weight_g, ia.avg_product_volume_cm3,
           ia.max_product_volume_cm3, ia.avg_product_density_g_cm3, ia.avg_product_photos_qty,
           ia.max_product_photos_qty, ia.heavy_product_ratio, ia.large_product_ratio,
           ia.oversized_product_ratio,
           CAST(year(o.order_purchase_timestamp) AS INTEGER) AS order_year,
           CASE WHEN month(o.order_purchase_timestamp) <= 6 THEN 1 ELSE 2 END AS order_semester,
           CAST(quarter(o.order_purchase_timestamp) AS INTEGER) AS order_quarter,
           CAST(month(o.order_purchase_timestamp) AS INTEGER) AS order_month_number,
           CASE WHEN month(o.order_purchase_timestamp) IN (12, 1, 2) THEN 'Summer'
                WHEN month(o.order_purchase_timestamp) IN (3, 4, 5) THEN 'Autumn'
                WHEN month(o.order_purchase_timestamp) IN (6, 7, 8) THEN 'Winter' ELSE 'Spring' END AS order_season,
           CAST(dayofweek(o.order_purchase_timestamp) AS INTEGER) AS order_day_of_week,
           CAST(dayofmonth(o.order_purchase_timestamp) AS INTEGER) AS order_day_of_month,
           CAST(dayofyear(o.order_purchase_timestamp) AS INTEGER) AS order_day_of_year,
           r.average_review_score
    FROM s_orders o
    LEFT JOIN s_customers c ON o.customer_id = c.customer_id
    LEFT JOIN f_geo g ON c.customer_zip_code_prefix = g.zip
    LEFT JOIN f_item_agg ia ON o.order_id = ia.order_id
    LEFT JOIN f_dominant d ON o.order_id = d.order_id
    LEFT JOIN f_dearest e ON o.order_id = e.order_id
    LEFT JOIN f_pay fp ON o.order_id = fp.order_id
    LEFT JOIN f_pay_type pt ON o.order_id = pt.order_id
    LEFT JOIN f_rev r ON o.order_id = r.order_id),
clean AS (
    SELECT * REPLACE (CAST(round_even(average_review_score, 0) AS INTEGER) AS average_review_score),
           CASE CAST(round_even(average_review_score, 0) AS INTEGER)
                WHEN 1 THEN 'Negative' WHEN 2 THEN 'Negative' WHEN 3 THEN 'Neutral'
                WHEN 4 THEN 'Positive' WHEN 5 THEN 'Positive' END AS review_sentiment
    FROM features
    WHERE COLUMNS(*) IS NOT NULL),
clean_status AS (
    SELECT *, CASE is_late_order WHEN 0 THEN 'On Time' WHEN 1 THEN 'Delayed' END AS delivery_status
    FROM clean)
