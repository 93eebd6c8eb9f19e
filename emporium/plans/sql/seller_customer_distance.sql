WITH points AS (
    SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng
    FROM raw_geolocation
    WHERE geolocation_lat BETWEEN -35 AND 6 AND geolocation_lng BETWEEN -75 AND -33
),
centroids AS (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
    FROM points GROUP BY 1
),
lines AS (
    SELECT DISTINCT i.order_id, i.order_item_id, i.seller_id, c.customer_zip_code_prefix,
           s.seller_zip_code_prefix
    FROM raw_order_items i
    JOIN raw_orders o ON i.order_id = o.order_id
    JOIN raw_customers c ON o.customer_id = c.customer_id
    JOIN raw_sellers s ON i.seller_id = s.seller_id
)
SELECT l.order_id, l.order_item_id, l.seller_id, l.customer_zip_code_prefix,
       l.seller_zip_code_prefix,
       CASE WHEN l.customer_zip_code_prefix = l.seller_zip_code_prefix THEN 0.0
            ELSE 2 * 6371.0 * asin(least(1.0, sqrt(
                pow(sin(radians(cc.lat - sc.lat) / 2), 2)
                + cos(radians(sc.lat)) * cos(radians(cc.lat)) * pow(sin(radians(cc.lng - sc.lng) / 2), 2))))
       END AS distance_km
FROM lines l
JOIN centroids cc ON l.customer_zip_code_prefix = cc.zip
JOIN centroids sc ON l.seller_zip_code_prefix = sc.zip
