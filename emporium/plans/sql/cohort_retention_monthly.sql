WITH people AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers
    WHERE customer_unique_id IS NOT NULL
),
active AS (
    SELECT DISTINCT p.customer_unique_id,
           strftime(timezone('UTC', o.order_purchase_timestamp), '%Y-%m') AS order_month
    FROM raw_orders o JOIN people p ON o.customer_id = p.customer_id
    WHERE o.order_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
),
cohorts AS (
    SELECT customer_unique_id, min(order_month) AS cohort_month FROM active GROUP BY 1
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
offsets AS (
    SELECT c.cohort_month,
           CAST((CAST(substr(a.order_month, 1, 4) AS INT) * 12 + CAST(substr(a.order_month, 6, 2) AS INT))
              - (CAST(substr(c.cohort_month, 1, 4) AS INT) * 12 + CAST(substr(c.cohort_month, 6, 2) AS INT))
                AS INT) AS month_offset,
           count(*) AS active_persons
    FROM active a JOIN cohorts c USING (customer_unique_id)
    GROUP BY 1, 2
)
SELECT o.cohort_month, o.month_offset, o.active_persons, s.cohort_size,
       o.active_persons / s.cohort_size AS retention
FROM offsets o JOIN sizes s USING (cohort_month)
