SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY (CASE WHEN order_purchase_timestamp IS NULL THEN 0 ELSE 1 END
                + CASE WHEN order_approved_at IS NULL THEN 0 ELSE 1 END
                + CASE WHEN order_delivered_carrier_date IS NULL THEN 0 ELSE 1 END
                + CASE WHEN order_delivered_customer_date IS NULL THEN 0 ELSE 1 END
                + CASE WHEN order_estimated_delivery_date IS NULL THEN 0 ELSE 1 END) DESC,
                 order_status DESC, customer_id DESC NULLS LAST,
                 order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
                 order_delivered_carrier_date DESC NULLS LAST,
                 order_delivered_customer_date DESC NULLS LAST,
                 order_estimated_delivery_date DESC NULLS LAST) AS rn
    FROM raw_orders WHERE order_id IS NOT NULL
) WHERE rn = 1
