SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
       o.order_status,
       o.order_purchase_timestamp AS order_purchase_ts,
       o.order_approved_at AS order_approved_ts,
       o.order_delivered_carrier_date AS order_delivered_carrier_ts,
       o.order_delivered_customer_date AS order_delivered_customer_ts,
       o.order_estimated_delivery_date AS order_estimated_delivery_ts,
       date_sub('hour', timezone('UTC', o.order_purchase_timestamp),
                timezone('UTC', o.order_approved_at)) AS hours_to_approve,
       date_sub('day', timezone('UTC', o.order_purchase_timestamp),
                timezone('UTC', o.order_delivered_customer_date)) AS days_to_deliver,
       date_sub('day', timezone('UTC', o.order_estimated_delivery_date),
                timezone('UTC', o.order_delivered_customer_date)) AS days_delivery_vs_estimate
FROM raw_orders o
LEFT JOIN raw_customers c ON o.customer_id = c.customer_id
