WITH answered AS (
    SELECT DISTINCT review_id, order_id, review_score, review_creation_date, review_answer_timestamp
    FROM raw_order_reviews
    WHERE review_answer_timestamp IS NOT NULL AND review_creation_date IS NOT NULL
)
SELECT strftime(timezone('UTC', review_creation_date), '%Y-%m') AS year_month, review_score,
       count(*) AS reviews,
       avg(date_sub('hour', timezone('UTC', review_creation_date), timezone('UTC', review_answer_timestamp)))
           AS avg_hours_to_answer,
       max(date_sub('hour', timezone('UTC', review_creation_date), timezone('UTC', review_answer_timestamp)))
           AS max_hours_to_answer
FROM answered GROUP BY 1, 2
