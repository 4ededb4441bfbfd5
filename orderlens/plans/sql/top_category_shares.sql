-- uses: staged, features
WITH long AS (
    UNPIVOT (SELECT order_status, customer_city, customer_state, payment_type, dominant_product_category_english,
                    most_expensive_product_category_english, order_season, review_sentiment FROM clean)
    ON COLUMNS(*) INTO NAME feature VALUE value),
counts AS (SELECT feature, value, count(*) AS orders FROM long WHERE value IS NOT NULL GROUP BY feature, value),
ranked AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY orders DESC, value ASC) AS rank,
                  sum(orders) OVER (PARTITION BY feature) AS non_null FROM counts)
SELECT feature, value, CAST(rank AS INTEGER) AS rank, orders, 100.0 * orders / non_null AS percent
FROM ranked WHERE rank <= 10
