SELECT 1 AS position, 'review_id' AS column_name, 'string' AS data_type, count(review_id) AS non_null, count(*) AS row_count FROM raw_order_reviews
UNION ALL SELECT 2, 'order_id', 'string', count(order_id), count(*) FROM raw_order_reviews
UNION ALL SELECT 3, 'review_score', 'bigint', count(review_score), count(*) FROM raw_order_reviews
UNION ALL SELECT 4, 'review_comment_title', 'string', count(review_comment_title), count(*) FROM raw_order_reviews
UNION ALL SELECT 5, 'review_comment_message', 'string', count(review_comment_message), count(*) FROM raw_order_reviews
UNION ALL SELECT 6, 'review_creation_date', 'timestamp', count(review_creation_date), count(*) FROM raw_order_reviews
UNION ALL SELECT 7, 'review_answer_timestamp', 'timestamp', count(review_answer_timestamp), count(*) FROM raw_order_reviews
