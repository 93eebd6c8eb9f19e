WITH months AS (
    SELECT order_id, strftime(timezone('UTC', min(order_purchase_timestamp)), '%Y-%m') AS year_month
    FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id
),
ie AS (
    SELECT i.order_id, t.product_category_name_english, i.price
    FROM raw_order_items i
    LEFT JOIN raw_products p ON i.product_id = p.product_id
    LEFT JOIN raw_product_category_translation t ON p.product_category_name = t.product_category_name
    LEFT JOIN raw_sellers s ON i.seller_id = s.seller_id
),
totals AS (
    SELECT m.year_month, ie.product_category_name_english,
           CAST(sum(ie.price) AS DECIMAL(38,9)) AS price_total
    FROM ie JOIN months m USING (order_id)
    WHERE ie.product_category_name_english IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year_month
                                 ORDER BY price_total DESC NULLS LAST,
                                          product_category_name_english ASC) AS category_rank
    FROM totals
)
SELECT year_month, CAST(category_rank AS INT) AS category_rank, product_category_name_english, price_total
FROM ranked WHERE category_rank <= 5
