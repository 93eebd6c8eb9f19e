SELECT 'raw_orders' AS child_table, 'customer_id' AS child_column, 'raw_customers' AS parent_table,
       'customer_id' AS parent_column,
       count(*) FILTER (WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.customer_id) FILTER (WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)) AS orphan_keys,
       count(*) FILTER (WHERE c.customer_id IS NULL) AS null_rows
FROM raw_orders c
UNION ALL
SELECT 'raw_order_items' AS child_table, 'order_id' AS child_column, 'raw_orders' AS parent_table,
       'order_id' AS parent_column,
       count(*) FILTER (WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.order_id) FILTER (WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)) AS orphan_keys,
       count(*) FILTER (WHERE c.order_id IS NULL) AS null_rows
FROM raw_order_items c
UNION ALL
SELECT 'raw_order_payments' AS child_table, 'order_id' AS child_column, 'raw_orders' AS parent_table,
       'order_id' AS parent_column,
       count(*) FILTER (WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.order_id) FILTER (WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)) AS orphan_keys,
       count(*) FILTER (WHERE c.order_id IS NULL) AS null_rows
FROM raw_order_payments c
UNION ALL
SELECT 'raw_order_reviews' AS child_table, 'order_id' AS child_column, 'raw_orders' AS parent_table,
       'order_id' AS parent_column,
       count(*) FILTER (WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.order_id) FILTER (WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)) AS orphan_keys,
       count(*) FILTER (WHERE c.order_id IS NULL) AS null_rows
FROM raw_order_reviews c
UNION ALL
SELECT 'raw_order_items' AS child_table, 'product_id' AS child_column, 'raw_products' AS parent_table,
       'product_id' AS parent_column,
       count(*) FILTER (WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.product_id) FILTER (WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL)) AS orphan_keys,
       count(*) FILTER (WHERE c.product_id IS NULL) AS null_rows
FROM raw_order_items c
UNION ALL
SELECT 'raw_order_items' AS child_table, 'seller_id' AS child_column, 'raw_sellers' AS parent_table,
       'seller_id' AS parent_column,
       count(*) FILTER (WHERE c.seller_id IS NOT NULL AND c.seller_id NOT IN (SELECT seller_id FROM raw_sellers WHERE seller_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.seller_id) FILTER (WHERE c.seller_id IS NOT NULL AND c.seller_id NOT IN (SELECT seller_id FROM raw_sellers WHERE seller_id IS NOT NULL)) AS orphan_keys,
       count(*) FILTER (WHERE c.seller_id IS NULL) AS null_rows
FROM raw_order_items c
UNION ALL
SELECT 'raw_products' AS child_table, 'product_category_name' AS child_column, 'raw_product_category_translation' AS parent_table,
       'product_category_name' AS parent_column,
       count(*) FILTER (WHERE c.product_category_name IS NOT NULL AND c.product_category_name NOT IN (SELECT product_category_name FROM raw_product_category_translation WHERE product_category_name IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.product_category_name) FILTER (WHERE c.product_category_name IS NOT NULL AND c.product_category_name NOT IN (SELECT product_category_name FROM raw_product_category_translation WHERE product_category_name IS NOT NULL)) AS orphan_keys,
       count(*) FILTER (WHERE c.product_category_name IS NULL) AS null_rows
FROM raw_products c
