WITH revenue AS (
    SELECT seller_id, sum(price) AS rev FROM raw_order_items GROUP BY seller_id
),
sellers AS (
    SELECT DISTINCT s.seller_state, s.seller_id FROM raw_sellers s WHERE s.seller_state IS NOT NULL
),
ranked AS (
    SELECT s.seller_state, s.seller_id,
           CAST(coalesce(r.rev, 0) AS DECIMAL(38,9)) AS revenue,
           row_number() OVER (PARTITION BY s.seller_state
                              ORDER BY coalesce(r.rev, 0) DESC, s.seller_id ASC) AS seller_rank
    FROM sellers s LEFT JOIN revenue r USING (seller_id)
)
SELECT seller_state, CAST(seller_rank AS INT) AS seller_rank, seller_id, revenue
FROM ranked WHERE seller_rank <= 3
