-- uses: staged
SELECT order_id, sum(payment_value) AS total_payment_value,
       sum(CAST(payment_installments AS BIGINT)) AS total_payment_installments, count(*) AS payment_count
FROM s_payments GROUP BY order_id
