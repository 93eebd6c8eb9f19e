SELECT order_id, CAST(payment_sequential AS BIGINT) AS payment_sequential, payment_type,
       CAST(payment_installments AS BIGINT) AS payment_installments,
       CAST(payment_value AS DECIMAL(27,9)) AS payment_amount
FROM raw_order_payments
