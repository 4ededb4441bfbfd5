-- uses: staged, features
SELECT payment_type, avg(CAST(average_review_score AS DOUBLE)) AS mean_score, count(*) AS orders
FROM clean GROUP BY payment_type
