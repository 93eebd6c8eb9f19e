SELECT p.product_id, p.product_category_name, t.product_category_name_english,
       p.product_name_length, p.product_description_length, p.product_photos_qty,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM raw_products p
LEFT JOIN raw_product_category_translation t
       ON CAST(p.product_category_name AS VARCHAR) = CAST(t.product_category_name AS VARCHAR)
