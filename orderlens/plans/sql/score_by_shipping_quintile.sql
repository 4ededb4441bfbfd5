-- uses: staged, features
WITH edges AS (SELECT quantile_cont(order_shipping_cost, [0.2, 0.4, 0.6, 0.8]) AS e FROM clean),
binned AS (SELECT c.*, 1 + len(list_filter(edges.e, lambda x: x < c.order_shipping_cost)) AS b FROM clean c, edges)
SELECT ['Very Low', 'Low', 'Medium', 'High', 'Very High'][b] AS shipping_bin,
       avg(CAST(average_review_score AS DOUBLE)) AS mean_score, avg(order_shipping_cost) AS mean_shipping_cost, count(*) AS orders
FROM binned GROUP BY b
