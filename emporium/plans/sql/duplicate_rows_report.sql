SELECT 'raw_customers' AS table_name, (SELECT count(*) FROM raw_customers) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)) AS distinct_rows,
       (SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'raw_geolocation' AS table_name, (SELECT count(*) FROM raw_geolocation) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_geolocation)) AS distinct_rows,
       (SELECT count(*) FROM raw_geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_geolocation)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT geolocation_zip_code_prefix FROM raw_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'raw_orders' AS table_name, (SELECT count(*) FROM raw_orders) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)) AS distinct_rows,
       (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'raw_order_items' AS table_name, (SELECT count(*) FROM raw_order_items) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items)) AS distinct_rows,
       (SELECT count(*) FROM raw_order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT order_id FROM raw_order_items WHERE order_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'raw_order_payments' AS table_name, (SELECT count(*) FROM raw_order_payments) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_payments)) AS distinct_rows,
       (SELECT count(*) FROM raw_order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_payments)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT order_id FROM raw_order_payments WHERE order_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'raw_order_reviews' AS table_name, (SELECT count(*) FROM raw_order_reviews) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_reviews)) AS distinct_rows,
       (SELECT count(*) FROM raw_order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_reviews)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT review_id FROM raw_order_reviews WHERE review_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'raw_products' AS table_name, (SELECT count(*) FROM raw_products) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products)) AS distinct_rows,
       (SELECT count(*) FROM raw_products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'raw_sellers' AS table_name, (SELECT count(*) FROM raw_sellers) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_sellers)) AS distinct_rows,
       (SELECT count(*) FROM raw_sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_sellers)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT seller_id FROM raw_sellers WHERE seller_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'raw_product_category_translation' AS table_name, (SELECT count(*) FROM raw_product_category_translation) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_product_category_translation)) AS distinct_rows,
       (SELECT count(*) FROM raw_product_category_translation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_product_category_translation)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT product_category_name FROM raw_product_category_translation WHERE product_category_name IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys
