-- uses: staged
WITH people AS (
    SELECT customer_unique_id,
           date_diff('day', max(order_purchase_timestamp)::DATE,
                     (SELECT max(order_purchase_timestamp)::DATE FROM s_orders)) AS recency_days,
           count(*) AS frequency, round(sum(paid), 2)::DOUBLE AS monetary
    FROM s_orders JOIN s_customers USING (customer_id)
    LEFT JOIN (SELECT order_id, sum(CAST(payment_value AS DECIMAL(30, 6))) AS paid FROM s_payments GROUP BY order_id)
    USING (order_id)
    WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id)
SELECT *, CASE WHEN recency_days IS NOT NULL THEN
           1 + 5 * (rank() OVER (ORDER BY recency_days DESC NULLS LAST) - 1) // count(recency_days) OVER () END,
       1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER (),
       CASE WHEN monetary IS NOT NULL THEN
           1 + 5 * (rank() OVER (ORDER BY monetary NULLS LAST) - 1) // count(monetary) OVER () END
FROM people
