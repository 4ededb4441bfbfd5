-- uses: staged
WITH buys AS (
    SELECT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp)::DATE AS month
    FROM s_orders JOIN s_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
firsts AS (SELECT person, min(month) AS cohort_month FROM buys GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since_first,
       count(DISTINCT person) AS customers, any_value(cohort_size) AS cohort_size,
       count(DISTINCT person) / any_value(cohort_size) AS retention
FROM buys JOIN firsts USING (person) JOIN sizes USING (cohort_month) GROUP BY 1, 2
