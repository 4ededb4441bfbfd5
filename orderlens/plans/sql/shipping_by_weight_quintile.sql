-- uses: staged, features
WITH edges AS (SELECT quantile_cont(avg_product_weight_g, [0.2, 0.4, 0.6, 0.8]) AS e FROM clean),
binned AS (SELECT c.*, 1 + len(list_filter(edges.e, lambda x: x < c.avg_product_weight_g)) AS b FROM clean c, edges)
SELECT ['Very Light', 'Light', 'Medium', 'Heavy', 'Very Heavy'][b] AS weight_bin,
       avg(avg_product_weight_g) AS mean_weight, avg(order_shipping_cost) AS mean_shipping_cost,
       avg(CAST(average_review_score AS DOUBLE)) AS mean_score, count(*) AS orders
FROM binned GROUP BY b
