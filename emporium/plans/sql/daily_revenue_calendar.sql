WITH days AS (
    SELECT CAST(d AS DATE) AS date_day
    FROM generate_series(DATE '2016-01-01', DATE '2019-12-31', INTERVAL 1 DAY) AS g(d)
),
items AS (
    SELECT i.order_id, sum(i.price + i.freight_value) AS total_order_amount
    FROM raw_order_items i
    LEFT JOIN raw_products p ON i.product_id = p.product_id
    LEFT JOIN raw_product_category_translation t ON p.product_category_name = t.product_category_name
    LEFT JOIN raw_sellers s ON i.seller_id = s.seller_id
    GROUP BY i.order_id
),
per_order AS (
    SELECT order_id, CAST(timezone('UTC', min(order_purchase_timestamp)) AS DATE) AS date_day
    FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id
),
per_day AS (
    SELECT date_day, count(*) AS n, sum(coalesce(i.total_order_amount, 0)) AS v
    FROM per_order LEFT JOIN items i USING (order_id) GROUP BY date_day
)
SELECT d.date_day, CAST(dayofweek(d.date_day) + 1 AS BIGINT) AS day_of_week_num,
       dayofweek(d.date_day) + 1 IN (1, 7) AS is_weekend,
       CAST(coalesce(p.n, 0) AS BIGINT) AS orders_placed,
       CAST(coalesce(p.v, 0) AS DECIMAL(38,9)) AS order_value
FROM days d LEFT JOIN per_day p USING (date_day)
