-- uses: staged, features
WITH s AS (SELECT customer_state, avg(CAST(average_review_score AS DOUBLE)) AS mean_score, count(*) AS orders
           FROM clean GROUP BY customer_state HAVING count(*) >= 100)
SELECT customer_state, mean_score, orders,
       CAST(row_number() OVER (ORDER BY mean_score ASC, customer_state ASC) AS INTEGER) AS rank
FROM s
