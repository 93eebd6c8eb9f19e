WITH months AS (
    SELECT order_id, strftime(timezone('UTC', min(order_purchase_timestamp)), '%Y-%m') AS year_month
    FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id
),
ie AS (
    SELECT i.order_id, i.seller_id, i.price
    FROM raw_order_items i
    LEFT JOIN raw_products p ON i.product_id = p.product_id
    LEFT JOIN raw_product_category_translation t ON p.product_category_name = t.product_category_name
    LEFT JOIN raw_sellers s ON i.seller_id = s.seller_id
),
monthly AS (
    SELECT ie.seller_id, m.year_month, CAST(coalesce(sum(ie.price), 0) AS DECIMAL(38,9)) AS month_revenue
    FROM ie JOIN months m USING (order_id) GROUP BY 1, 2
)
SELECT seller_id, year_month, month_revenue,
       CAST(sum(month_revenue) OVER (PARTITION BY seller_id ORDER BY year_month
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,9)) AS cumulative_revenue
FROM monthly
