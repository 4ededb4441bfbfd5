-- uses: staged, features
WITH c AS (SELECT delivery_status, review_sentiment, count(*) AS orders
           FROM clean_status GROUP BY delivery_status, review_sentiment)
SELECT delivery_status, review_sentiment, orders,
       100.0 * orders / sum(orders) OVER (PARTITION BY delivery_status) AS percent
FROM c
