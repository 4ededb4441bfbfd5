-- uses: staged
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       price + freight_value AS item_total_value,
       CASE WHEN price <> 0 THEN round(CAST(CAST(freight_value / price * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE END
           AS freight_percentage,
       coalesce(freight_value = 0, false) AS is_free_shipping,
       CASE WHEN freight_value < 10 THEN 'Low' WHEN freight_value < 25 THEN 'Medium' ELSE 'High' END AS shipping_cost_category
FROM s_items
