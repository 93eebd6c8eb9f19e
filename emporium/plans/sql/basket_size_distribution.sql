WITH orders AS (SELECT DISTINCT order_id FROM raw_orders WHERE order_id IS NOT NULL),
lines AS (SELECT order_id, count(DISTINCT order_item_id) AS n FROM raw_order_items GROUP BY order_id),
sizes AS (
    SELECT CAST(coalesce(l.n, 0) AS BIGINT) AS lines, count(*) AS orders
    FROM orders o LEFT JOIN lines l USING (order_id) GROUP BY 1
)
SELECT lines, orders, orders / sum(orders) OVER () AS share FROM sizes
