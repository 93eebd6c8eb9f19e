SELECT i.seller_id, max(s.seller_state) AS seller_state, count(*) AS item_rows,
       count(DISTINCT i.order_id) AS order_count,
       CAST(sum(i.price) AS DECIMAL(38,9)) AS price_total,
       CAST(sum(i.freight_value) AS DECIMAL(38,9)) AS freight_total,
       CAST(sum(i.price) AS DOUBLE) / count(i.price) AS avg_price
FROM raw_order_items i
LEFT JOIN raw_products p ON i.product_id = p.product_id
LEFT JOIN raw_product_category_translation t ON p.product_category_name = t.product_category_name
LEFT JOIN raw_sellers s ON i.seller_id = s.seller_id
GROUP BY i.seller_id
