WITH latest AS (
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY (CASE WHEN order_purchase_timestamp IS NULL THEN 0 ELSE 1 END
                + CASE WHEN order_approved_at IS NULL THEN 0 ELSE 1 END
                + CASE WHEN order_delivered_carrier_date IS NULL THEN 0 ELSE 1 END
                + CASE WHEN order_delivered_customer_date IS NULL THEN 0 ELSE 1 END
                + CASE WHEN order_estimated_delivery_date IS NULL THEN 0 ELSE 1 END) DESC,
                 order_status DESC, customer_id DESC NULLS LAST,
                 order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
                 order_delivered_carrier_date DESC NULLS LAST,
                 order_delivered_customer_date DESC NULLS LAST,
                 order_estimated_delivery_date DESC NULLS LAST) AS rn
    FROM raw_orders WHERE order_id IS NOT NULL
) WHERE rn = 1
), sold AS (
    SELECT DISTINCT i.seller_id, o.order_id, o.order_purchase_timestamp AS purchase_ts,
           o.order_delivered_customer_date AS delivered_ts,
           date_sub('day', timezone('UTC', o.order_estimated_delivery_date),
                    timezone('UTC', o.order_delivered_customer_date)) > 0 AS late
    FROM raw_order_items i JOIN latest o USING (order_id)
), scores AS (
    SELECT DISTINCT review_id, order_id, review_score, review_creation_date
    FROM raw_order_reviews WHERE review_score IS NOT NULL
), orders_before AS (
    SELECT a.order_id, a.seller_id, a.purchase_ts,
           count(*) FILTER (b.purchase_ts < a.purchase_ts) AS orders_before,
           count(*) FILTER (b.delivered_ts < a.purchase_ts) AS delivered_before,
           count(*) FILTER (b.delivered_ts < a.purchase_ts AND b.late) AS late_before
    FROM sold a LEFT JOIN sold b ON a.seller_id = b.seller_id AND a.order_id <> b.order_id
    GROUP BY ALL
), reviews_before AS (
    SELECT a.order_id, a.seller_id, avg(s.review_score) AS avg_review_before
    FROM sold a JOIN sold b ON a.seller_id = b.seller_id AND a.order_id <> b.order_id
    JOIN scores s ON s.order_id = b.order_id AND s.review_creation_date < a.purchase_ts
    GROUP BY ALL
)
SELECT o.*, avg_review_before FROM orders_before o LEFT JOIN reviews_before USING (order_id, seller_id)
