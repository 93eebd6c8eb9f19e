WITH oe AS (
    SELECT o.order_id, o.customer_id, o.order_status,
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
),
ie AS (
    SELECT i.order_id, i.price, i.freight_value, i.price + i.freight_value AS gross
    FROM raw_order_items i
    LEFT JOIN raw_products p ON i.product_id = p.product_id
    LEFT JOIN raw_product_category_translation t
           ON p.product_category_name = t.product_category_name
    LEFT JOIN raw_sellers s ON i.seller_id = s.seller_id
),
items AS (
    SELECT order_id,
           CAST(sum(price) AS DECIMAL(38,9)) AS total_item_amount,
           CAST(sum(freight_value) AS DECIMAL(38,9)) AS total_freight_amount,
           CAST(sum(gross) AS DECIMAL(38,9)) AS total_order_amount
    FROM ie GROUP BY order_id
),
paid AS (
    SELECT order_id, CAST(sum(payment_value) AS DECIMAL(38,9)) AS total_payment_amount
    FROM raw_order_payments GROUP BY order_id
),
scores AS (
    SELECT order_id, avg(review_score) AS avg_review_score
    FROM raw_order_reviews GROUP BY order_id
)
SELECT oe.order_id, oe.customer_id,
       CAST(timezone('UTC', oe.order_purchase_ts) AS DATE) AS order_date,
       oe.order_status, oe.order_purchase_ts, oe.order_approved_ts,
       oe.order_delivered_carrier_ts, oe.order_delivered_customer_ts,
       oe.order_estimated_delivery_ts, oe.hours_to_approve, oe.days_to_deliver,
       oe.days_delivery_vs_estimate, items.total_item_amount, items.total_freight_amount,
       items.total_order_amount, paid.total_payment_amount, scores.avg_review_score
FROM oe
LEFT JOIN items ON oe.order_id = items.order_id
LEFT JOIN paid ON oe.order_id = paid.order_id
LEFT JOIN scores ON oe.order_id = scores.order_id
