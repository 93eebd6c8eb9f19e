SELECT o.*,
       CASE WHEN o.customer_id IS NULL THEN 'null_customer_id' ELSE 'unknown_customer' END AS reason
FROM raw_orders o
WHERE o.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)
