SELECT review_id, order_id, CAST(review_score AS BIGINT) AS review_score,
       review_comment_title, review_comment_message,
       review_creation_date AS review_creation_ts,
       review_answer_timestamp AS review_answer_ts
FROM raw_order_reviews
