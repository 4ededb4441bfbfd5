-- uses: staged, features
SELECT delivery_status, avg(CAST(average_review_score AS DOUBLE)) AS mean_score, count(*) AS orders
FROM clean_status GROUP BY delivery_status
