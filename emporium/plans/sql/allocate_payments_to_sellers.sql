WITH sellers AS (
    SELECT order_id, seller_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS items_amount
    FROM raw_order_items GROUP BY ALL
), paid AS (
    SELECT order_id, (round(sum(payment_value), 2) * 100)::HUGEINT AS cents FROM raw_order_payments GROUP BY ALL
), weighed AS (
    SELECT s.*, coalesce(cents, 0) AS cents,
           CASE WHEN sum(items_amount) OVER o = 0 OR min(items_amount) OVER o < 0 THEN 1::HUGEINT
                ELSE (items_amount * 1000000000)::HUGEINT END AS weight
    FROM sellers s LEFT JOIN paid USING (order_id) WINDOW o AS (PARTITION BY order_id)
), parts AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id)::HUGEINT AS weights,
           ((cents * weight) % weights + weights) % weights AS cut,
           (cents * weight - cut) // weights AS part
    FROM weighed
), ranked AS (
    SELECT *, cents - sum(part) OVER (PARTITION BY order_id) AS extra,
           row_number() OVER (PARTITION BY order_id ORDER BY cut DESC, seller_id) AS turn
    FROM parts
)
SELECT order_id, seller_id, items_amount::DECIMAL(38, 9) AS items_amount,
       (part + CASE WHEN turn <= extra THEN 1 ELSE 0 END)::DECIMAL(38, 9) / 100 AS paid_amount
FROM ranked
