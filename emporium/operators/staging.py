"""Staging models: one typed, renamed projection per raw table.

Staging keeps every input row. Nothing is filtered, trimmed, re-cased or
deduplicated; casts are strict (ANSI), so text that is not a valid number or
timestamp fails the job instead of turning into NULL.

Each model is one SQL ``SELECT`` with named inputs in braces. The same text
runs over DataFrames (:func:`run_model`) and, formatted with catalog table
names, defines the persistent view published in the staging database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

STG_CUSTOMERS = """
SELECT CAST(customer_id AS STRING) AS customer_id,
       CAST(customer_unique_id AS STRING) AS customer_unique_id,
       CAST(customer_zip_code_prefix AS BIGINT) AS customer_zip_code_prefix,
       CAST(customer_city AS STRING) AS customer_city,
       CAST(customer_state AS STRING) AS customer_state
FROM {customers}
"""

STG_GEOLOCATION = """
SELECT CAST(geolocation_zip_code_prefix AS BIGINT) AS geolocation_zip_code_prefix,
       CAST(geolocation_lat AS DOUBLE) AS geolocation_lat,
       CAST(geolocation_lng AS DOUBLE) AS geolocation_lng,
       CAST(geolocation_city AS STRING) AS geolocation_city,
       CAST(geolocation_state AS STRING) AS geolocation_state
FROM {geolocation}
"""

STG_ORDERS = """
SELECT CAST(order_id AS STRING) AS order_id,
       CAST(customer_id AS STRING) AS customer_id,
       CAST(order_status AS STRING) AS order_status,
       CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_ts,
       CAST(order_approved_at AS TIMESTAMP) AS order_approved_ts,
       CAST(order_delivered_carrier_date AS TIMESTAMP) AS order_delivered_carrier_ts,
       CAST(order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_ts,
       CAST(order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery_ts
FROM {orders}
"""

STG_ORDER_ITEMS = """
SELECT CAST(order_id AS STRING) AS order_id,
       CAST(order_item_id AS BIGINT) AS order_item_id,
       CAST(product_id AS STRING) AS product_id,
       CAST(seller_id AS STRING) AS seller_id,
       CAST(shipping_limit_date AS TIMESTAMP) AS shipping_limit_ts,
       CAST(price AS DECIMAL(27,9)) AS price_amount,
       CAST(freight_value AS DECIMAL(27,9)) AS freight_amount
FROM {order_items}
"""

STG_ORDER_PAYMENTS = """
SELECT CAST(order_id AS STRING) AS order_id,
       CAST(payment_sequential AS BIGINT) AS payment_sequential,
       CAST(payment_type AS STRING) AS payment_type,
       CAST(payment_installments AS BIGINT) AS payment_installments,
       CAST(payment_value AS DECIMAL(27,9)) AS payment_amount
FROM {order_payments}
"""

STG_ORDER_REVIEWS = """
SELECT CAST(review_id AS STRING) AS review_id,
       CAST(order_id AS STRING) AS order_id,
       CAST(review_score AS BIGINT) AS review_score,
       review_comment_title,
       review_comment_message,
       CAST(review_creation_date AS TIMESTAMP) AS review_creation_ts,
       CAST(review_answer_timestamp AS TIMESTAMP) AS review_answer_ts
FROM {order_reviews}
"""

STG_ORDER_STATUS_EVENTS = """
SELECT order_id, order_status, order_purchase_ts, order_approved_ts,
       order_delivered_carrier_ts, order_delivered_customer_ts, order_estimated_delivery_ts
FROM {stg_orders}
"""

STG_SELLERS = """
SELECT CAST(seller_id AS STRING) AS seller_id,
       CAST(seller_zip_code_prefix AS BIGINT) AS seller_zip_code_prefix,
       CAST(seller_city AS STRING) AS seller_city,
       CAST(seller_state AS STRING) AS seller_state
FROM {sellers}
"""

STG_PRODUCT_CATEGORY_TRANSLATION = """
SELECT CAST(product_category_name AS STRING) AS product_category_name,
       CAST(product_category_name_english AS STRING) AS product_category_name_english
FROM {product_category_translation}
"""

STG_PRODUCTS = """
SELECT CAST(product_id AS STRING) AS product_id,
       CAST(product_category_name AS STRING) AS product_category_name,
       CAST(product_name_length AS BIGINT) AS product_name_length,
       CAST(product_description_length AS BIGINT) AS product_description_length,
       CAST(product_photos_qty AS BIGINT) AS product_photos_qty,
       CAST(product_weight_g AS BIGINT) AS product_weight_g,
       CAST(product_length_cm AS BIGINT) AS product_length_cm,
       CAST(product_height_cm AS BIGINT) AS product_height_cm,
       CAST(product_width_cm AS BIGINT) AS product_width_cm
FROM {products}
"""

# The public product file spells two columns 'lenght'; both spellings are accepted.
PRODUCT_SPELLINGS = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}


def run_model(text: str, **inputs: DataFrame) -> DataFrame:
    """Run a model's SQL text with DataFrames bound to its named inputs."""
    spark = next(iter(inputs.values())).sparkSession
    return spark.sql(text, **inputs)


def stg_customers(customers: DataFrame) -> DataFrame:
    return run_model(STG_CUSTOMERS, customers=customers)


def stg_geolocation(geolocation: DataFrame) -> DataFrame:
    return run_model(STG_GEOLOCATION, geolocation=geolocation)


def stg_orders(orders: DataFrame) -> DataFrame:
    return run_model(STG_ORDERS, orders=orders)


def stg_order_items(order_items: DataFrame) -> DataFrame:
    return run_model(STG_ORDER_ITEMS, order_items=order_items)


def stg_order_payments(order_payments: DataFrame) -> DataFrame:
    return run_model(STG_ORDER_PAYMENTS, order_payments=order_payments)


def stg_order_reviews(order_reviews: DataFrame) -> DataFrame:
    return run_model(STG_ORDER_REVIEWS, order_reviews=order_reviews)


def stg_order_status_events(staged_orders: DataFrame) -> DataFrame:
    """One status row per staged order with its five milestones (no unpivot)."""
    return run_model(STG_ORDER_STATUS_EVENTS, stg_orders=staged_orders)


def stg_sellers(sellers: DataFrame) -> DataFrame:
    return run_model(STG_SELLERS, sellers=sellers)


def stg_product_category_translation(translation: DataFrame) -> DataFrame:
    return run_model(STG_PRODUCT_CATEGORY_TRANSLATION, product_category_translation=translation)


def normalize_product_columns(products: DataFrame) -> DataFrame:
    for wrong, right in PRODUCT_SPELLINGS.items():
        if wrong in products.columns and right not in products.columns:
            products = products.withColumnRenamed(wrong, right)
    return products


def stg_products(products: DataFrame) -> DataFrame:
    return run_model(STG_PRODUCTS, products=normalize_product_columns(products))
