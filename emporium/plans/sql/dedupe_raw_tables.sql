SELECT 'raw_customers' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)) AS kept_rows
UNION ALL
SELECT 'raw_geolocation' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_geolocation)) AS kept_rows
UNION ALL
SELECT 'raw_orders' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)) AS kept_rows
UNION ALL
SELECT 'raw_order_items' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items)) AS kept_rows
UNION ALL
SELECT 'raw_order_payments' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_payments)) AS kept_rows
UNION ALL
SELECT 'raw_order_reviews' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_reviews)) AS kept_rows
UNION ALL
SELECT 'raw_products' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products)) AS kept_rows
UNION ALL
SELECT 'raw_sellers' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_sellers)) AS kept_rows
UNION ALL
SELECT 'raw_product_category_translation' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_product_category_translation)) AS kept_rows
