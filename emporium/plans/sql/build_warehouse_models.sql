WITH oe AS (
    SELECT o.order_id, o.customer_id FROM raw_orders o
    LEFT JOIN raw_customers c ON o.customer_id = c.customer_id
),
ie AS (
    SELECT i.order_id FROM raw_order_items i
    LEFT JOIN raw_products p ON i.product_id = p.product_id
    LEFT JOIN raw_product_category_translation t ON p.product_category_name = t.product_category_name
    LEFT JOIN raw_sellers s ON i.seller_id = s.seller_id
)
SELECT 'stg_customers' AS model_name, 'ecommerce_staging' AS database_name, 'view' AS materialization, (SELECT count(*) FROM raw_customers) AS row_count
UNION ALL SELECT 'stg_geolocation', 'ecommerce_staging', 'view', (SELECT count(*) FROM raw_geolocation)
UNION ALL SELECT 'stg_orders', 'ecommerce_staging', 'view', (SELECT count(*) FROM raw_orders)
UNION ALL SELECT 'stg_order_items', 'ecommerce_staging', 'view', (SELECT count(*) FROM raw_order_items)
UNION ALL SELECT 'stg_order_payments', 'ecommerce_staging', 'view', (SELECT count(*) FROM raw_order_payments)
UNION ALL SELECT 'stg_order_reviews', 'ecommerce_staging', 'view', (SELECT count(*) FROM raw_order_reviews)
UNION ALL SELECT 'stg_order_status_events', 'ecommerce_staging', 'view', (SELECT count(*) FROM raw_orders)
UNION ALL SELECT 'stg_sellers', 'ecommerce_staging', 'view', (SELECT count(*) FROM raw_sellers)
UNION ALL SELECT 'stg_product_category_translation', 'ecommerce_staging', 'view', (SELECT count(*) FROM raw_product_category_translation)
UNION ALL SELECT 'stg_products', 'ecommerce_staging', 'view', (SELECT count(*) FROM raw_products)
UNION ALL SELECT 'int_orders_enriched', 'ecommerce_intermediate', 'view', (SELECT count(*) FROM oe)
UNION ALL SELECT 'int_order_items_enriched', 'ecommerce_intermediate', 'view', (SELECT count(*) FROM ie)
UNION ALL SELECT 'int_customer_orders', 'ecommerce_intermediate', 'view', (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM oe))
UNION ALL SELECT 'dim_customers', 'ecommerce_marts', 'table', (SELECT count(*) FROM raw_customers)
UNION ALL SELECT 'dim_products', 'ecommerce_marts', 'table', (SELECT count(*) FROM raw_products p LEFT JOIN raw_product_category_translation t ON p.product_category_name = t.product_category_name)
UNION ALL SELECT 'dim_sellers', 'ecommerce_marts', 'table', (SELECT count(*) FROM raw_sellers)
UNION ALL SELECT 'dim_dates', 'ecommerce_marts', 'table', 1461
UNION ALL SELECT 'fct_orders', 'ecommerce_marts', 'table', (SELECT count(*) FROM oe)
UNION ALL SELECT 'fct_order_items', 'ecommerce_marts', 'table', (SELECT count(*) FROM ie)
UNION ALL SELECT 'fct_payments', 'ecommerce_marts', 'table', (SELECT count(*) FROM raw_order_payments)
