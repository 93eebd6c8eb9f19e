SELECT md5(concat_ws('-',
           coalesce(CAST(order_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
           coalesce(CAST(payment_sequential AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
           coalesce(CAST(payment_type AS VARCHAR), '_dbt_utils_surrogate_key_null_')))
           AS payment_sk,
       order_id, payment_sequential, payment_type, payment_installments,
       payment_value AS payment_amount
FROM raw_order_payments
