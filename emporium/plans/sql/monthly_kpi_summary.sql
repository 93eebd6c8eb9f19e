WITH months AS (
    SELECT order_id, strftime(timezone('UTC', min(order_purchase_timestamp)), '%Y-%m') AS year_month
    FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id
),
buyers AS (
    SELECT m.year_month, count(DISTINCT c.customer_unique_id) AS buyers
    FROM (SELECT DISTINCT order_id, customer_id FROM raw_orders WHERE order_id IS NOT NULL) o
    JOIN raw_customers c ON o.customer_id = c.customer_id
    JOIN months m ON o.order_id = m.order_id
    WHERE c.customer_unique_id IS NOT NULL
    GROUP BY 1
),
latest AS (
    SELECT order_id, order_status FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY (CASE WHEN order_purchase_timestamp IS NULL THEN 0 ELSE 1 END
                    + CASE WHEN order_approved_at IS NULL THEN 0 ELSE 1 END
                    + CASE WHEN order_delivered_carrier_date IS NULL THEN 0 ELSE 1 END
                    + CASE WHEN order_delivered_customer_date IS NULL THEN 0 ELSE 1 END
                    + CASE WHEN order_estimated_delivery_date IS NULL THEN 0 ELSE 1 END) DESC,
                     order_status DESC, customer_id DESC NULLS LAST) AS rn
        FROM raw_orders WHERE order_id IS NOT NULL) WHERE rn = 1
),
items AS (
    SELECT i.order_id, sum(i.price + i.freight_value) AS total_order_amount
    FROM raw_order_items i
    LEFT JOIN raw_products p ON i.product_id = p.product_id
    LEFT JOIN raw_product_category_translation t ON p.product_category_name = t.product_category_name
    LEFT JOIN raw_sellers s ON i.seller_id = s.seller_id
    GROUP BY i.order_id
),
scores AS (SELECT order_id, avg(review_score) AS avg_review_score FROM raw_order_reviews GROUP BY 1)
SELECT m.year_month, count(*) AS orders, coalesce(max(b.buyers), 0) AS buyers,
       count(*) FILTER (WHERE l.order_status = 'canceled') AS canceled_orders,
       CAST(sum(coalesce(i.total_order_amount, 0)) AS DECIMAL(38,9)) AS order_value,
       avg(s.avg_review_score) AS avg_review_score
FROM months m
LEFT JOIN latest l USING (order_id)
LEFT JOIN items i USING (order_id)
LEFT JOIN scores s USING (order_id)
LEFT JOIN buyers b ON b.year_month = m.year_month
GROUP BY m.year_month
