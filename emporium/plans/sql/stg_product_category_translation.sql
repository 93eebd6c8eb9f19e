SELECT product_category_name, product_category_name_english FROM raw_product_category_translation
