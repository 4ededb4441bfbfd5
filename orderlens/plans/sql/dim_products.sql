-- uses: staged
SELECT p.product_id, p.product_category_name, t.product_category_name_english, p.product_photos_qty,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
       m.product_volume_cm3, m.product_density_g_cm3, m.product_dimension_category, m.product_weight_category,
       m.shipping_size_class
FROM s_products p
LEFT JOIN s_translation t ON p.product_category_name = t.product_category_name
JOIN s_products_m m ON p.product_id = m.product_id
