SELECT order_id, CAST(order_item_id AS BIGINT) AS order_item_id, product_id, seller_id,
       shipping_limit_date AS shipping_limit_ts,
       CAST(price AS DECIMAL(27,9)) AS price_amount,
       CAST(freight_value AS DECIMAL(27,9)) AS freight_amount
FROM raw_order_items
