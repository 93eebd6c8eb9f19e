WITH pickups AS (
    SELECT order_id, min(order_delivered_carrier_date) AS pickup FROM raw_orders
    WHERE order_delivered_carrier_date IS NOT NULL GROUP BY order_id
)
SELECT i.seller_id, count(*) AS lines,
       count(*) FILTER (WHERE p.pickup > i.shipping_limit_date) AS late_lines,
       count(*) FILTER (WHERE p.pickup > i.shipping_limit_date) / count(*) AS late_share
FROM raw_order_items i JOIN pickups p ON i.order_id = p.order_id
GROUP BY i.seller_id
