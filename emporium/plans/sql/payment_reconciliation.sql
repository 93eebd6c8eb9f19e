WITH items AS (
    SELECT i.order_id, CAST(sum(i.price + i.freight_value) AS DECIMAL(38,9)) AS total_order_amount
    FROM raw_order_items i
    LEFT JOIN raw_products p ON i.product_id = p.product_id
    LEFT JOIN raw_product_category_translation t ON p.product_category_name = t.product_category_name
    LEFT JOIN raw_sellers s ON i.seller_id = s.seller_id
    GROUP BY i.order_id
),
paid AS (
    SELECT order_id, CAST(sum(payment_value) AS DECIMAL(38,9)) AS total_payment_amount
    FROM raw_order_payments GROUP BY order_id
),
orders AS (SELECT DISTINCT order_id FROM raw_orders WHERE order_id IS NOT NULL)
SELECT o.order_id, i.total_order_amount, p.total_payment_amount,
       CAST(p.total_payment_amount - i.total_order_amount AS DECIMAL(38,9)) AS difference,
       CASE WHEN i.total_order_amount IS NULL AND p.total_payment_amount IS NULL THEN 'neither'
            WHEN i.total_order_amount IS NULL THEN 'no_items'
            WHEN p.total_payment_amount IS NULL THEN 'no_payment'
            WHEN p.total_payment_amount = i.total_order_amount THEN 'match'
            WHEN p.total_payment_amount > i.total_order_amount THEN 'overpaid'
            ELSE 'underpaid' END AS status
FROM orders o LEFT JOIN items i USING (order_id) LEFT JOIN paid p USING (order_id)
