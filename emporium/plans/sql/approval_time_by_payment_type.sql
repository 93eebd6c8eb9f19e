WITH approvals AS (
    SELECT DISTINCT o.order_id,
           date_sub('hour', timezone('UTC', o.order_purchase_timestamp),
                    timezone('UTC', o.order_approved_at)) AS h
    FROM raw_orders o LEFT JOIN raw_customers c ON o.customer_id = c.customer_id
    WHERE o.order_approved_at IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
),
pairs AS (
    SELECT DISTINCT p.order_id, p.payment_type, a.h
    FROM raw_order_payments p JOIN approvals a ON p.order_id = a.order_id
)
SELECT payment_type, count(*) AS orders, avg(h) AS avg_hours,
       quantile_cont(h, 0.5) AS median_hours, max(h) AS max_hours
FROM pairs GROUP BY payment_type
