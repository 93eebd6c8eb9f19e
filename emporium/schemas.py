"""Declared schemas of the nine raw marketplace tables.

Column order is the order of the source files. Money is an exact decimal with
nine fractional digits; decimal(27,9) leaves room for sums of sums without the
scale loss Spark applies to decimal(38,9) arithmetic.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(27, 9)
GROSS = T.DecimalType(28, 9)
TOTAL = T.DecimalType(38, 9)

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": _struct(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", L),
        ("customer_city", S), ("customer_state", S),
    ),
    "raw_geolocation": _struct(
        ("geolocation_zip_code_prefix", L), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
    "raw_orders": _struct(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "raw_order_items": _struct(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY),
    ),
    "raw_order_payments": _struct(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", MONEY),
    ),
    "raw_order_reviews": _struct(
        ("review_id", S), ("order_id", S), ("review_score", L), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "raw_products": _struct(
        ("product_id", S), ("product_category_name", S), ("product_name_length", L),
        ("product_description_length", L), ("product_photos_qty", L), ("product_weight_g", L),
        ("product_length_cm", L), ("product_height_cm", L), ("product_width_cm", L),
    ),
    "raw_sellers": _struct(
        ("seller_id", S), ("seller_zip_code_prefix", L), ("seller_city", S), ("seller_state", S),
    ),
    "raw_product_category_translation": _struct(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# The five order milestone columns, in their natural order.
ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
