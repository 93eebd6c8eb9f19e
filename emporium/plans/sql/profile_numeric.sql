SELECT 'order_item_id' AS column_name, count(CAST(order_item_id AS DOUBLE)) AS count, avg(CAST(order_item_id AS DOUBLE)) AS mean, stddev_samp(CAST(order_item_id AS DOUBLE)) AS std,
       min(CAST(order_item_id AS DOUBLE)) AS min, quantile_cont(CAST(order_item_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(order_item_id AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(order_item_id AS DOUBLE), 0.75) AS p75, max(CAST(order_item_id AS DOUBLE)) AS max
FROM raw_order_items
UNION ALL
SELECT 'price' AS column_name, count(CAST(price AS DOUBLE)) AS count, avg(CAST(price AS DOUBLE)) AS mean, stddev_samp(CAST(price AS DOUBLE)) AS std,
       min(CAST(price AS DOUBLE)) AS min, quantile_cont(CAST(price AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(price AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(price AS DOUBLE), 0.75) AS p75, max(CAST(price AS DOUBLE)) AS max
FROM raw_order_items
UNION ALL
SELECT 'freight_value' AS column_name, count(CAST(freight_value AS DOUBLE)) AS count, avg(CAST(freight_value AS DOUBLE)) AS mean, stddev_samp(CAST(freight_value AS DOUBLE)) AS std,
       min(CAST(freight_value AS DOUBLE)) AS min, quantile_cont(CAST(freight_value AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(freight_value AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(freight_value AS DOUBLE), 0.75) AS p75, max(CAST(freight_value AS DOUBLE)) AS max
FROM raw_order_items
