WITH cats AS (
    SELECT DISTINCT product_id, product_category_name FROM raw_products
    WHERE product_category_name IS NOT NULL
      AND product_category_name NOT IN (
          SELECT product_category_name FROM raw_product_category_translation
          WHERE product_category_name IS NOT NULL)
)
SELECT c.product_category_name,
       (SELECT count(*) FROM raw_products p WHERE p.product_category_name = c.product_category_name) AS products,
       count(i.product_id) AS item_rows
FROM (SELECT DISTINCT product_category_name FROM cats) c
LEFT JOIN cats k ON k.product_category_name = c.product_category_name
LEFT JOIN raw_order_items i ON i.product_id = k.product_id
GROUP BY c.product_category_name
