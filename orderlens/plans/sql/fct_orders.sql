-- uses: staged
WITH it AS (SELECT order_id, count(*) AS total_order_volume, count(DISTINCT product_id) AS total_products,
                   sum(price) AS total_order_value, sum(freight_value) AS order_shipping_cost,
                   sum(price + freight_value) AS total_order_revenue, avg(price) AS average_item_value
            FROM s_items GROUP BY order_id),
pay AS (SELECT order_id, sum(payment_value) AS total_payment_value,
               sum(CAST(payment_installments AS BIGINT)) AS total_payment_installments, count(*) AS payment_count
        FROM s_payments GROUP BY order_id),
rev AS (SELECT order_id, count(*) AS total_reviews,
               round(CAST(CAST(avg(review_score) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS average_review_score,
               max(CASE WHEN review_comment_message IS NOT NULL AND trim(review_comment_message, ' ') <> '' THEN 1 ELSE 0 END)
                   AS is_comment_written,
               round(CAST(CAST(avg(date_diff('day', CAST(review_creation_date AS DATE), CAST(review_answer_timestamp AS DATE)))
                     AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS average_review_response_days
        FROM s_reviews GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       CAST(date_diff('day', CAST(o.order_delivered_carrier_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS total_shipping_days,
       CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS total_delivery_days,
       CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_approved_at AS DATE)) AS INTEGER) AS approval_efficiency_days,
       CAST(date_diff('day', CAST(o.order_approved_at AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_efficiency_days,
       it.total_products, it.total_order_volume, it.total_order_value, it.order_shipping_cost, it.total_order_revenue,
       it.average_item_value, pay.total_payment_value, pay.total_payment_installments, pay.payment_count,
       rev.total_reviews, rev.average_review_score, rev.is_comment_written, rev.average_review_response_days,
       c.customer_city, c.customer_state
FROM s_orders o
LEFT JOIN s_customers c ON o.customer_id = c.customer_id
LEFT JOIN it ON o.order_id = it.order_id
LEFT JOIN pay ON o.order_id = pay.order_id
LEFT JOIN rev ON o.order_id = rev.order_id
