WITH reviews AS (
    SELECT DISTINCT review_id, order_id, review_score, review_comment_message
    FROM raw_order_reviews
    WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL
),
terms AS (
    SELECT review_id, order_id, review_score, review_comment_message,
           unnest(regexp_extract_all(lower(review_comment_message), '\p{L}+')) AS term
    FROM reviews
),
per_review AS (
    SELECT review_id, order_id, review_score, review_comment_message, term, count(*) AS n
    FROM terms GROUP BY ALL
)
SELECT review_score, term, count(*) AS reviews, sum(n) AS occurrences
FROM per_review GROUP BY 1, 2
