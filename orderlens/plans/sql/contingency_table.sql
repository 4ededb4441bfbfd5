-- uses: staged, features
WITH v AS (SELECT DISTINCT payment_type FROM clean), s AS (SELECT DISTINCT review_sentiment FROM clean),
c AS (SELECT payment_type, review_sentiment, count(*) AS n FROM clean GROUP BY ALL)
SELECT v.payment_type, s.review_sentiment, coalesce(c.n, 0) AS orders
FROM v CROSS JOIN s LEFT JOIN c ON v.payment_type IS NOT DISTINCT FROM c.payment_type
                              AND s.review_sentiment = c.review_sentiment
