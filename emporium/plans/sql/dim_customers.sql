WITH history AS (
    SELECT o.customer_id,
           count(DISTINCT o.order_id) AS total_orders,
           min(o.order_purchase_timestamp) AS first_order_ts,
           max(o.order_purchase_timestamp) AS last_order_ts
    FROM raw_orders o
    LEFT JOIN raw_customers c ON o.customer_id = c.customer_id
    GROUP BY o.customer_id
)
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city,
       c.customer_state, h.total_orders, h.first_order_ts, h.last_order_ts
FROM raw_customers c
LEFT JOIN history h ON c.customer_id = h.customer_id
