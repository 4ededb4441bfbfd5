-- uses: staged, features
SELECT order_id, delivery_delayed_days, is_late_order, order_approval_efficiency_hours,
       order_delivery_efficiency_days, order_shipping_days
FROM features
