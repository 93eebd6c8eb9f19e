"""Report jobs: (spark, folder of raw tables) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import marts, orders, reports, sellers
from emporium.plans.models import ModelSet


def _models(spark: SparkSession, source_dir: str) -> ModelSet:
    return ModelSet.open(spark, source_dir)


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per person for segmentation."""
    m = _models(spark, source_dir)
    return reports.customer_rfm(m.stg_orders, m.stg_customers, marts.order_payment_totals(m.stg_order_payments))


def cohort_retention_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention of buyer cohorts by month of first purchase."""
    m = _models(spark, source_dir)
    return reports.cohort_retention_monthly(m.stg_orders, m.stg_customers)


def customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours between each person's consecutive orders."""
    m = _models(spark, source_dir)
    return reports.customer_order_gaps(m.stg_orders, m.stg_customers)


def zip_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """One representative coordinate per zip prefix."""
    return reports.zip_centroids(_models(spark, source_dir).stg_geolocation)


def seller_customer_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Great-circle distance between seller and customer per item line."""
    m = _models(spark, source_dir)
    return reports.seller_customer_distance(
        m.stg_order_items, m.stg_orders, m.stg_customers, m.stg_sellers,
        reports.zip_centroids(m.stg_geolocation),
    )


def freight_ratio_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight relative to price per seller-state to customer-state route."""
    m = _models(spark, source_dir)
    return reports.freight_ratio_by_route(m.stg_order_items, m.int_orders_enriched, m.stg_sellers)


def top_sellers_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three highest-revenue sellers in each seller state."""
    m = _models(spark, source_dir)
    return reports.top_sellers_per_state(m.stg_order_items, m.stg_sellers)


def monthly_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue and freight per purchase month and English category."""
    m = _models(spark, source_dir)
    return reports.monthly_revenue_by_category(m.int_order_items_enriched, m.stg_orders)


def top_categories_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five English categories with the highest item revenue each month."""
    m = _models(spark, source_dir)
    return reports.top_categories_per_month(
        reports.monthly_revenue_by_category(m.int_order_items_enriched, m.stg_orders)
    )


def review_score_vs_delivery_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review scores by how early or late the order arrived."""
    m = _models(spark, source_dir)
    return reports.review_score_vs_delivery_delay(m.stg_order_reviews, m.int_orders_enriched)


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders have 0, 1, 2, ... item lines."""
    m = _models(spark, source_dir)
    return reports.basket_size_distribution(m.stg_orders, m.stg_order_items)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item cost against payments per order, classified."""
    return reports.payment_reconciliation(_models(spark, source_dir).fct_orders)


def untranslated_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories without an English name and how much they sell."""
    m = _models(spark, source_dir)
    return reports.untranslated_categories(
        m.raw.products, m.raw.product_category_translation, m.stg_order_items
    )


def seller_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per seller with a running total."""
    m = _models(spark, source_dir)
    return reports.seller_running_revenue(m.int_order_items_enriched, m.stg_orders)


def category_pair_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often two English categories are bought in the same order."""
    return reports.category_pair_cooccurrence(_models(spark, source_dir).int_order_items_enriched)


def review_text_terms_by_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of review messages per review score."""
    return reports.review_text_terms_by_score(_models(spark, source_dir).stg_order_reviews)


def approval_time_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment approval time per payment type."""
    m = _models(spark, source_dir)
    return reports.approval_time_by_payment_type(m.stg_order_payments, m.int_orders_enriched)


def monthly_kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders, buyers, cancellations, order value and mean review score."""
    m = _models(spark, source_dir)
    return reports.monthly_kpi_summary(
        m.stg_orders, m.stg_customers, orders.latest_versions(m.raw.orders),
        marts.order_item_totals(m.int_order_items_enriched), marts.order_review_scores(m.stg_order_reviews),
    )


def order_timeline_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose milestones are out of sequence."""
    return reports.order_timeline_anomalies(_models(spark, source_dir).stg_orders)


def shipping_limit_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each seller's lines handed to the carrier after the deadline."""
    m = _models(spark, source_dir)
    return reports.shipping_limit_compliance(m.stg_order_items, m.stg_orders)


def orders_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per order from an extract with repeats and versions."""
    return orders.latest_versions(_models(spark, source_dir).raw.orders)


def order_milestones_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's milestone timestamps, one row per milestone."""
    return reports.order_milestones_long(_models(spark, source_dir).raw.orders)


def customer_history_by_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order history per person rather than per order-level customer id."""
    m = _models(spark, source_dir)
    return reports.customer_history_by_person(m.stg_orders, m.stg_customers)


def delivery_performance_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery speed and lateness by customer state and purchase month."""
    return reports.delivery_performance_by_state_month(_models(spark, source_dir).int_orders_enriched)


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, revenue and freight per seller, unknown sellers included."""
    return reports.seller_scorecard(_models(spark, source_dir).int_order_items_enriched)


def daily_revenue_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and order value for every calendar day, zero-filled."""
    m = _models(spark, source_dir)
    return reports.daily_revenue_calendar(
        m.dim_dates, m.stg_orders, marts.order_item_totals(m.int_order_items_enriched)
    )


def payment_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment rows, amounts and value share by type and month."""
    m = _models(spark, source_dir)
    return reports.payment_mix_monthly(m.stg_order_payments, m.stg_orders)


def city_name_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """City spelling variants per zip prefix reconciled to one canonical name."""
    return reports.city_name_normalization(_models(spark, source_dir).stg_geolocation)


def review_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long answers to reviews take, per creation month and review score."""
    return reports.review_response_time(_models(spark, source_dir).stg_order_reviews)


def seller_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders and lateness against the estimate per seller."""
    m = _models(spark, source_dir)
    return reports.seller_delivery_performance(m.stg_order_items, m.int_orders_enriched)


def allocate_payments_to_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was paid for each order, split among its sellers to the cent."""
    raw = _models(spark, source_dir).raw
    return sellers.allocate_payments(raw.order_items, raw.order_payments)


def seller_history_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known about each seller when an order was placed."""
    raw = _models(spark, source_dir).raw
    return sellers.history_at_purchase(orders.latest_versions(raw.orders), raw.order_items, raw.order_reviews)
