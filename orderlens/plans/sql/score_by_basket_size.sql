-- uses: staged, features
SELECT total_products, avg(CAST(average_review_score AS DOUBLE)) AS mean_score, count(*) AS orders
FROM clean GROUP BY total_products HAVING count(*) >= 50
