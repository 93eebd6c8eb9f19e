WITH rows_ AS (
    SELECT DISTINCT o.order_id, o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
           o.order_status, o.order_purchase_timestamp, o.order_approved_at,
           o.order_delivered_carrier_date, o.order_delivered_customer_date,
           o.order_estimated_delivery_date,
           date_sub('day', timezone('UTC', o.order_purchase_timestamp),
                    timezone('UTC', o.order_delivered_customer_date)) AS days_to_deliver,
           date_sub('day', timezone('UTC', o.order_estimated_delivery_date),
                    timezone('UTC', o.order_delivered_customer_date)) AS late_days
    FROM raw_orders o LEFT JOIN raw_customers c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
)
SELECT strftime(timezone('UTC', order_purchase_timestamp), '%Y-%m') AS year_month, customer_state,
       count(DISTINCT order_id) AS delivered_orders,
       avg(days_to_deliver) AS avg_days_to_deliver,
       count(DISTINCT order_id) FILTER (WHERE late_days > 0) AS late_orders,
       count(DISTINCT order_id) FILTER (WHERE late_days > 0) / count(DISTINCT order_id) AS late_share
FROM rows_ GROUP BY 1, 2
