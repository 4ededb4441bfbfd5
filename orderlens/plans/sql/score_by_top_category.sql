-- uses: staged, features
WITH per_cat AS (
    SELECT dominant_product_category_english AS category, count(*) AS orders,
           avg(CAST(average_review_score AS DOUBLE)) AS mean_score
    FROM clean GROUP BY dominant_product_category_english),
top AS (SELECT * FROM per_cat ORDER BY orders DESC, category ASC LIMIT 15)
SELECT category, orders, mean_score,
       CAST(row_number() OVER (ORDER BY mean_score DESC, category ASC) AS INTEGER) AS rank
FROM top
