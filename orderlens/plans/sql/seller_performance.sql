-- uses: staged
WITH known AS (
    SELECT order_id, date_diff('day', order_estimated_delivery_date::DATE,
                               order_delivered_customer_date::DATE) AS delay FROM s_orders),
scores AS (SELECT order_id, avg(review_score) AS score FROM s_reviews GROUP BY order_id)
SELECT seller_id, count(*) AS orders,
       count(*) FILTER (delay > 0) / nullif(count(delay), 0) AS late_rate,
       avg(delay) AS mean_delay_days, avg(score) AS mean_score
FROM (SELECT DISTINCT seller_id, order_id FROM s_items)
LEFT JOIN known USING (order_id) LEFT JOIN scores USING (order_id)
GROUP BY seller_id HAVING count(*) >= 50
