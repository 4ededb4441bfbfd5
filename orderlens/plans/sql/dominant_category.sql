-- uses: staged, features
SELECT a.order_id, d.dominant_product_category_english
FROM f_item_agg a LEFT JOIN f_dominant d ON a.order_id = d.order_id
