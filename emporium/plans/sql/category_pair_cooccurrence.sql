WITH sets AS (
    SELECT DISTINCT i.order_id, t.product_category_name_english AS cat
    FROM raw_order_items i
    LEFT JOIN raw_products p ON i.product_id = p.product_id
    LEFT JOIN raw_product_category_translation t ON p.product_category_name = t.product_category_name
    LEFT JOIN raw_sellers s ON i.seller_id = s.seller_id
    WHERE t.product_category_name_english IS NOT NULL
)
SELECT a.cat AS category_a, b.cat AS category_b, count(*) AS orders
FROM sets a JOIN sets b ON a.order_id = b.order_id AND a.cat < b.cat
GROUP BY 1, 2
