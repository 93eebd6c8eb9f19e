WITH people AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers
    WHERE customer_unique_id IS NOT NULL
),
times AS (
    SELECT order_id, min(order_purchase_timestamp) AS t FROM raw_orders
    WHERE order_id IS NOT NULL GROUP BY order_id
),
seq AS (
    SELECT DISTINCT p.customer_unique_id, o.order_id
    FROM raw_orders o JOIN people p ON o.customer_id = p.customer_id
    WHERE o.order_id IS NOT NULL
),
linked AS (
    SELECT s.customer_unique_id, s.order_id, t.t,
           lag(s.order_id) OVER w AS previous_order_id,
           lag(t.t) OVER w AS previous_t
    FROM seq s JOIN times t USING (order_id)
    WINDOW w AS (PARTITION BY s.customer_unique_id ORDER BY t.t, s.order_id)
)
SELECT customer_unique_id, order_id, previous_order_id,
       date_sub('hour', timezone('UTC', previous_t), timezone('UTC', t)) AS gap_hours
FROM linked WHERE previous_order_id IS NOT NULL
