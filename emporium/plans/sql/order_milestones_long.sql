SELECT DISTINCT order_id, milestone, milestone_ts FROM (
    SELECT order_id, 'purchase' AS milestone, order_purchase_timestamp AS milestone_ts FROM raw_orders
    UNION ALL SELECT order_id, 'approved', order_approved_at FROM raw_orders
    UNION ALL SELECT order_id, 'delivered_carrier', order_delivered_carrier_date FROM raw_orders
    UNION ALL SELECT order_id, 'delivered_customer', order_delivered_customer_date FROM raw_orders
    UNION ALL SELECT order_id, 'estimated_delivery', order_estimated_delivery_date FROM raw_orders
) WHERE order_id IS NOT NULL AND milestone_ts IS NOT NULL
