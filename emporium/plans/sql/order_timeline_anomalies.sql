SELECT DISTINCT order_id, anomaly FROM (
    SELECT order_id, 'approved_before_purchase' AS anomaly FROM raw_orders
    WHERE order_approved_at < order_purchase_timestamp
    UNION ALL
    SELECT order_id, 'carrier_before_approved' FROM raw_orders
    WHERE order_delivered_carrier_date < order_approved_at
    UNION ALL
    SELECT order_id, 'delivered_before_carrier' FROM raw_orders
    WHERE order_delivered_customer_date < order_delivered_carrier_date
    UNION ALL
    SELECT order_id, 'delivered_before_purchase' FROM raw_orders
    WHERE order_delivered_customer_date < order_purchase_timestamp
) WHERE order_id IS NOT NULL
