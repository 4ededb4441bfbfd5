-- uses: staged, features
WITH raw AS (SELECT 'raw_score' AS measure, printf('%.2f', average_review_score) AS value, count(*) AS orders
             FROM features WHERE average_review_score IS NOT NULL GROUP BY 2),
rnd AS (SELECT 'rounded_score' AS measure, CAST(average_review_score AS VARCHAR) AS value, count(*) AS orders
        FROM clean GROUP BY 2),
sen AS (SELECT 'sentiment' AS measure, review_sentiment AS value, count(*) AS orders FROM clean GROUP BY 2),
a AS (SELECT * FROM raw UNION ALL SELECT * FROM rnd UNION ALL SELECT * FROM sen)
SELECT measure, value, orders,
       round(CAST(CAST(100.0 * orders / sum(orders) OVER (PARTITION BY measure) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE AS percent
FROM a
