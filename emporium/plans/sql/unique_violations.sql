SELECT order_id AS unique_field, count(*) AS n_records FROM raw_orders
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
