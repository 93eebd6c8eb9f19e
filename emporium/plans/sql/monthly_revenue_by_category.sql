WITH months AS (
    SELECT order_id, strftime(timezone('UTC', min(order_purchase_timestamp)), '%Y-%m') AS year_month
    FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id
),
ie AS (
    SELECT i.order_id, t.product_category_name_english, i.price, i.freight_value
    FROM raw_order_items i
    LEFT JOIN raw_products p ON i.product_id = p.product_id
    LEFT JOIN raw_product_category_translation t ON p.product_category_name = t.product_category_name
    LEFT JOIN raw_sellers s ON i.seller_id = s.seller_id
)
SELECT m.year_month, ie.product_category_name_english, count(*) AS item_rows,
       count(DISTINCT ie.order_id) AS order_count,
       CAST(sum(ie.price) AS DECIMAL(38,9)) AS price_total,
       CAST(sum(ie.freight_value) AS DECIMAL(38,9)) AS freight_total
FROM ie JOIN months m USING (order_id)
GROUP BY 1, 2
