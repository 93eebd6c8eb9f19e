WITH people AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers
    WHERE customer_unique_id IS NOT NULL
),
pairs AS (
    SELECT p.customer_unique_id, o.order_id, max(o.order_purchase_timestamp) AS latest_ts
    FROM raw_orders o JOIN people p ON o.customer_id = p.customer_id
    WHERE o.order_id IS NOT NULL
    GROUP BY p.customer_unique_id, o.order_id
),
paid AS (
    SELECT order_id, sum(payment_value) AS total_payment_amount
    FROM raw_order_payments GROUP BY order_id
)
SELECT customer_unique_id,
       date_sub('day', timezone('UTC', max(latest_ts)), TIMESTAMP '2018-10-01 00:00:00') AS recency_days,
       count(*) AS frequency,
       CAST(sum(coalesce(total_payment_amount, 0)) AS DECIMAL(38,9)) AS monetary
FROM pairs LEFT JOIN paid USING (order_id)
GROUP BY customer_unique_id
