WITH months AS (
    SELECT order_id, strftime(timezone('UTC', min(order_purchase_timestamp)), '%Y-%m') AS year_month
    FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id
),
mix AS (
    SELECT m.year_month, p.payment_type, count(*) AS payment_rows,
           CAST(sum(p.payment_value) AS DECIMAL(38,9)) AS amount_total,
           avg(p.payment_installments) AS avg_installments
    FROM raw_order_payments p JOIN months m ON p.order_id = m.order_id
    GROUP BY 1, 2
)
SELECT *, CASE WHEN sum(amount_total) OVER (PARTITION BY year_month) <> 0
               THEN CAST(amount_total AS DOUBLE)
                    / CAST(sum(amount_total) OVER (PARTITION BY year_month) AS DOUBLE) END AS value_share
FROM mix
