"""Mart models: four dimensions and three facts.

The order fact aggregates every child table to one row per order *before*
joining, so an order with several items, payments and reviews is never
multiplied. The three aggregates and the joins share the ``order_id`` hash
partitioning, so Spark plans one shuffle per input and no re-shuffle between
the joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import surrogate_key, utc_date
from emporium.schemas import TOTAL

CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2019, 12, 31)


def dim_customers(staged_customers: DataFrame, customer_orders: DataFrame) -> DataFrame:
    """Every staged customer with its order history; no orders gives NULL, not 0."""
    return staged_customers.join(customer_orders, "customer_id", "left").select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
        "customer_state", "total_orders", "first_order_ts", "last_order_ts",
    )


def dim_products(staged_products: DataFrame, staged_translation: DataFrame) -> DataFrame:
    """Every product with its English category; no fallback to the original name."""
    translation = staged_translation.select(
        F.col("product_category_name").cast("string").alias("product_category_name"),
        F.col("product_category_name_english").cast("string").alias("product_category_name_english"),
    )
    products = staged_products.withColumn(
        "product_category_name", F.col("product_category_name").cast("string")
    )
    return products.join(translation, "product_category_name", "left").select(
        F.col("product_id").cast("string").alias("product_id"),
        "product_category_name", "product_category_name_english", "product_name_length",
        "product_description_length", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    )


def dim_sellers(staged_sellers: DataFrame) -> DataFrame:
    return staged_sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def dim_dates(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """A date spine, one row per day with both ends included, and calendar attributes.

    Days are generated with ``range`` so the spine is split across tasks
    instead of being one array in one row.
    """
    if start > end:
        raise ValueError(f"calendar start {start} is after its end {end}")
    days = (end - start).days + 1
    spine = spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )
    dow = F.dayofweek("date_day").cast("bigint")
    return spine.select(
        "date_day",
        F.year("date_day").cast("bigint").alias("year_num"),
        F.quarter("date_day").cast("bigint").alias("quarter_num"),
        F.month("date_day").cast("bigint").alias("month_num"),
        F.date_format("date_day", "yyyy-MM").alias("year_month"),
        F.dayofmonth("date_day").cast("bigint").alias("day_num"),
        dow.alias("day_of_week_num"),
        F.when(dow.isin(1, 7), True).otherwise(False).alias("is_weekend"),
    )


def order_item_totals(items_enriched: DataFrame) -> DataFrame:
    """Price, freight and gross sums per order (NULL when no value is present)."""
    return items_enriched.groupBy("order_id").agg(
        F.sum("price_amount").cast(TOTAL).alias("total_item_amount"),
        F.sum("freight_amount").cast(TOTAL).alias("total_freight_amount"),
        F.sum("gross_item_amount").cast(TOTAL).alias("total_order_amount"),
    )


def order_payment_totals(staged_payments: DataFrame) -> DataFrame:
    return staged_payments.groupBy("order_id").agg(
        F.sum("payment_amount").cast(TOTAL).alias("total_payment_amount")
    )


def order_review_scores(staged_reviews: DataFrame) -> DataFrame:
    return staged_reviews.groupBy("order_id").agg(
        F.avg("review_score").cast("double").alias("avg_review_score")
    )


FCT_ORDERS_COLUMNS = [
    "order_id", "customer_id", "order_date", "order_status", "order_purchase_ts",
    "order_approved_ts", "order_delivered_carrier_ts", "order_delivered_customer_ts",
    "order_estimated_delivery_ts", "hours_to_approve", "days_to_deliver",
    "days_delivery_vs_estimate", "total_item_amount", "total_freight_amount",
    "total_order_amount", "total_payment_amount", "avg_review_score",
]


def fct_orders(
    orders_enriched: DataFrame,
    items_enriched: DataFrame,
    staged_payments: DataFrame,
    staged_reviews: DataFrame,
) -> DataFrame:
    """One row per enriched order with durations and per-order child measures.

    ``total_order_amount`` sums the per-line gross amount, so a line with NULL
    freight adds its price to the item total but nothing to the order total.
    ``items_enriched`` may be the enriched item view or the written item fact:
    only ``order_id`` and the three amounts are read.
    """
    return (
        orders_enriched.join(order_item_totals(items_enriched), "order_id", "left")
        .join(order_payment_totals(staged_payments), "order_id", "left")
        .join(order_review_scores(staged_reviews), "order_id", "left")
        .withColumn("order_date", utc_date("order_purchase_ts"))
        .select(*FCT_ORDERS_COLUMNS)
    )


def fct_order_items(items_enriched: DataFrame) -> DataFrame:
    """One row per enriched item line keyed by a hash of order id and line number."""
    return items_enriched.select(
        surrogate_key("order_id", "order_item_id").alias("order_item_sk"),
        "order_id", "order_item_id", "product_id", "seller_id", "product_category_name",
        "product_category_name_english", "seller_city", "seller_state", "shipping_limit_ts",
        "price_amount", "freight_amount", "gross_item_amount",
    )


def fct_payments(staged_payments: DataFrame) -> DataFrame:
    """One row per staged payment keyed by a hash of order, sequence and type."""
    return staged_payments.select(
        surrogate_key("order_id", "payment_sequential", "payment_type").alias("payment_sk"),
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_amount",
    )
