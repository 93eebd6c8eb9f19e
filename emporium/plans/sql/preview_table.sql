SELECT CAST(row_number() OVER (ORDER BY order_purchase_timestamp ASC NULLS LAST, order_id ASC NULLS LAST,
              order_status ASC NULLS LAST, customer_id ASC NULLS LAST,
              order_approved_at ASC NULLS LAST, order_delivered_carrier_date ASC NULLS LAST,
              order_delivered_customer_date ASC NULLS LAST,
              order_estimated_delivery_date ASC NULLS LAST) AS INT) AS row_num,
       *
FROM raw_orders
ORDER BY row_num
LIMIT 5
