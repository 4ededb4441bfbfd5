-- uses: staged, features
SELECT order_id, total_products, total_order_volume, total_sellers, total_order_value, order_shipping_cost,
       total_order_revenue, average_item_value, distinct_product_categories
FROM f_item_agg
