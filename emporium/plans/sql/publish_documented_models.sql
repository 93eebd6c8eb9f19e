SELECT * FROM (VALUES
    ('stg_customers', 'ecommerce_staging', true),
    ('stg_orders', 'ecommerce_staging', true),
    ('stg_order_items', 'ecommerce_staging', true),
    ('stg_products', 'ecommerce_staging', true),
    ('stg_sellers', 'ecommerce_staging', true),
    ('int_order_items_enriched', 'ecommerce_intermediate', true),
    ('int_orders_enriched', 'ecommerce_intermediate', true),
    ('int_customer_orders', 'ecommerce_intermediate', true)
) AS t(model_name, database_name, has_comment)
