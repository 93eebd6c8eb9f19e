SELECT c.customer_unique_id, count(DISTINCT o.customer_id) AS customer_ids,
       count(DISTINCT o.order_id) AS total_orders,
       min(o.order_purchase_timestamp) AS first_order_ts,
       max(o.order_purchase_timestamp) AS last_order_ts
FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
WHERE c.customer_unique_id IS NOT NULL
GROUP BY c.customer_unique_id
