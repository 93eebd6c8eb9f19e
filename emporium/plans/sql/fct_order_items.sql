SELECT md5(concat_ws('-',
           coalesce(CAST(i.order_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
           coalesce(CAST(i.order_item_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')))
           AS order_item_sk,
       i.order_id, i.order_item_id, i.product_id, i.seller_id, p.product_category_name,
       t.product_category_name_english, s.seller_city, s.seller_state,
       i.shipping_limit_date AS shipping_limit_ts,
       i.price AS price_amount, i.freight_value AS freight_amount,
       CAST(i.price + i.freight_value AS DECIMAL(28,9)) AS gross_item_amount
FROM raw_order_items i
LEFT JOIN raw_products p ON i.product_id = p.product_id
LEFT JOIN raw_product_category_translation t ON p.product_category_name = t.product_category_name
LEFT JOIN raw_sellers s ON i.seller_id = s.seller_id
