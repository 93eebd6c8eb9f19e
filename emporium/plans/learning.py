"""Estimate, sampling, similarity and learning jobs: (spark, folder of raw tables) -> DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import approx, forecast, learning, marts, orders, reports, similarity
from emporium.plans.models import ModelSet

LATE_SPLIT = dt.datetime(2018, 6, 1)
REVIEW_SPLIT = dt.datetime(2018, 5, 1)
DEMAND_WEEKS = dt.date(2016, 10, 3), dt.date(2018, 7, 30)


def approx_distinct_buyers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buying persons per month."""
    m = ModelSet.open(spark, source_dir)
    return approx.approx_distinct_buyers_monthly(m.stg_orders, m.stg_customers)


def approx_delivery_days_quantiles_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per state."""
    return approx.approx_delivery_days_quantiles(ModelSet.open(spark, source_dir).int_orders_enriched)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most sold products by item rows."""
    return approx.top_products_by_rows(ModelSet.open(spark, source_dir).stg_order_items, 20)


def stratified_order_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible 10% sample of orders within each customer state."""
    return approx.stratified_order_sample(ModelSet.open(spark, source_dir).int_orders_enriched, 0.1, 7)


def near_duplicate_review_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of different review messages that are near copies."""
    reviews = ModelSet.open(spark, source_dir).stg_order_reviews
    return similarity.near_duplicate_pairs(
        similarity.term_sets(reviews, "review_comment_message", 5), 0.8
    )


def frequent_category_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of English categories bought together in at least 0.2% of orders."""
    return learning.frequent_category_sets(ModelSet.open(spark, source_dir).int_order_items_enriched)


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """K-means segments of persons by recency, frequency and monetary value."""
    m = ModelSet.open(spark, source_dir)
    rfm = reports.customer_rfm(m.stg_orders, m.stg_customers, marts.order_payment_totals(m.stg_order_payments))
    return learning.customer_segments(rfm)


def late_delivery_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a delivered order arrives late, from what is known at purchase."""
    m = ModelSet.open(spark, source_dir)
    examples = learning.late_delivery_examples(
        orders.latest_versions(m.raw.orders), m.stg_customers, m.stg_order_items, m.stg_products,
        m.stg_sellers,
    )
    return learning.late_delivery_classifier(examples, LATE_SPLIT)


def low_review_score_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a review scores 1 or 2, from delivery outcome and text."""
    m = ModelSet.open(spark, source_dir)
    examples = learning.low_score_examples(m.stg_order_reviews, orders.latest_versions(m.raw.orders))
    return learning.low_review_score_classifier(examples, REVIEW_SPLIT)


def demand_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items ordered of each product category in each week."""
    raw = ModelSet.open(spark, source_dir).raw
    return forecast.weekly_demand(
        orders.latest_versions(raw.orders), raw.order_items, raw.products, raw.product_category_translation)


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items of each product category expected in the eight weeks from August 2018, beside the actual ones."""
    return forecast.forecast_demand(demand_by_week(spark, source_dir), *DEMAND_WEEKS)
