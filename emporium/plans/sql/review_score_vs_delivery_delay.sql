WITH reviews AS (
    SELECT DISTINCT review_id, order_id, review_score FROM raw_order_reviews
    WHERE review_score IS NOT NULL
),
delays AS (
    SELECT DISTINCT o.order_id,
           date_sub('day', timezone('UTC', o.order_estimated_delivery_date),
                    timezone('UTC', o.order_delivered_customer_date)) AS d
    FROM raw_orders o LEFT JOIN raw_customers c ON o.customer_id = c.customer_id
    WHERE o.order_delivered_customer_date IS NOT NULL
)
SELECT CASE WHEN d <= -7 THEN 'early_7_plus' WHEN d <= -1 THEN 'early' WHEN d = 0 THEN 'on_time'
            WHEN d <= 6 THEN 'late' ELSE 'late_7_plus' END AS delay_bucket,
       count(*) AS reviews, avg(review_score) AS avg_score,
       avg(CASE WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_score_share
FROM reviews JOIN delays USING (order_id)
GROUP BY 1
