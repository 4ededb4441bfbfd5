-- uses: staged
WITH sales AS (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
           t.category, count(DISTINCT i.order_id) AS orders, count(*) AS units,
           sum(i.price + i.freight_value) AS revenue
    FROM s_items i JOIN s_orders o USING (order_id) LEFT JOIN s_products p USING (product_id)
    LEFT JOIN (SELECT product_category_name, min(product_category_name_english) AS category
               FROM s_translation GROUP BY ALL) t ON p.product_category_name = t.product_category_name
    WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY ALL)
SELECT s.*, b.revenue AS previous_revenue
FROM sales s LEFT JOIN sales b
  ON b.category IS NOT DISTINCT FROM s.category AND b.month = s.month - INTERVAL 1 MONTH
