SELECT o.customer_id,
       count(DISTINCT o.order_id) AS total_orders,
       min(o.order_purchase_timestamp) AS first_order_ts,
       max(o.order_purchase_timestamp) AS last_order_ts
FROM raw_orders o
LEFT JOIN raw_customers c ON o.customer_id = c.customer_id
GROUP BY o.customer_id
