-- uses: staged, features
SELECT p.order_id, p.payment_count, p.total_payment_installments, t.payment_type, p.total_payment_value,
       CASE WHEN a.order_id IS NOT NULL THEN p.total_payment_value - a.total_order_revenue END AS payment_difference
FROM f_pay p JOIN f_pay_type t ON p.order_id = t.order_id LEFT JOIN f_item_agg a ON p.order_id = a.order_id
