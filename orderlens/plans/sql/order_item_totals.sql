-- uses: staged
SELECT order_id, count(*) AS total_order_volume, count(DISTINCT product_id) AS total_products,
       sum(price) AS total_order_value, sum(freight_value) AS order_shipping_cost,
       sum(price + freight_value) AS total_order_revenue, avg(price) AS average_item_value
FROM s_items GROUP BY order_id
