WITH delivered AS (
    SELECT DISTINCT o.order_id,
           date_sub('day', timezone('UTC', o.order_estimated_delivery_date),
                    timezone('UTC', o.order_delivered_customer_date)) AS d
    FROM raw_orders o LEFT JOIN raw_customers c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
),
pairs AS (
    SELECT DISTINCT i.seller_id, i.order_id FROM raw_order_items i
)
SELECT p.seller_id, count(DISTINCT p.order_id) AS delivered_orders, avg(d.d) AS avg_days_vs_estimate,
       count(DISTINCT p.order_id) FILTER (WHERE d.d > 0) AS late_orders,
       count(DISTINCT p.order_id) FILTER (WHERE d.d > 0) / count(DISTINCT p.order_id) AS late_share
FROM pairs p JOIN delivered d USING (order_id)
GROUP BY p.seller_id
