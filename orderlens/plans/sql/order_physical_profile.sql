-- uses: staged, features
SELECT order_id, avg_product_weight_g, max_product_weight_g, avg_product_volume_cm3, max_product_volume_cm3,
       avg_product_density_g_cm3, avg_product_photos_qty, max_product_photos_qty, heavy_product_ratio,
       large_product_ratio, oversized_product_ratio
FROM f_item_agg
