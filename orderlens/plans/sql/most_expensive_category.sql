-- uses: staged, features
SELECT order_id, most_expensive_product_category_english FROM f_dearest
