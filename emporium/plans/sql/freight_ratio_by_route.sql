WITH order_states AS (
    SELECT DISTINCT o.order_id, c.customer_state
    FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
    WHERE c.customer_state IS NOT NULL
),
seller_states AS (
    SELECT DISTINCT seller_id, seller_state FROM raw_sellers WHERE seller_state IS NOT NULL
)
SELECT s.seller_state, o.customer_state, count(*) AS item_rows,
       CAST(sum(i.freight_value) AS DECIMAL(38,9)) AS freight_total,
       avg(CASE WHEN i.price > 0 AND i.freight_value IS NOT NULL
                THEN CAST(i.freight_value AS DOUBLE) / CAST(i.price AS DOUBLE) END) AS avg_freight_ratio
FROM raw_order_items i
JOIN order_states o ON i.order_id = o.order_id
JOIN seller_states s ON i.seller_id = s.seller_id
GROUP BY 1, 2
