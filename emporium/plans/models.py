"""The twenty warehouse models over one folder of raw tables, and their jobs.

:class:`ModelSet` builds each model at most once per instance, so models that
feed several others (enriched orders and items) share one plan object.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import intermediate, marts, staging
from emporium.sources.catalog import layer_database, replace_table
from emporium.sources.raw import RawTables

DEFAULT_BASE = "ecommerce"

STAGING_MODELS = (
    "stg_customers", "stg_geolocation", "stg_orders", "stg_order_items", "stg_order_payments",
    "stg_order_reviews", "stg_order_status_events", "stg_sellers",
    "stg_product_category_translation", "stg_products",
)
INTERMEDIATE_MODELS = ("int_orders_enriched", "int_order_items_enriched", "int_customer_orders")
MART_MODELS = (
    "dim_customers", "dim_products", "dim_sellers", "dim_dates", "fct_orders",
    "fct_order_items", "fct_payments",
)
ALL_MODELS = STAGING_MODELS + INTERMEDIATE_MODELS + MART_MODELS

LAYER_OF = {
    **{m: "staging" for m in STAGING_MODELS},
    **{m: "intermediate" for m in INTERMEDIATE_MODELS},
    **{m: "marts" for m in MART_MODELS},
}

# One-line descriptions of the documented models, stored as catalog comments.
MODEL_DESCRIPTIONS = {
    "stg_customers": "Cleaned Olist customers",
    "stg_orders": "Cleaned orders",
    "stg_order_items": "Cleaned order items",
    "stg_products": "Cleaned products",
    "stg_sellers": "Cleaned sellers",
    "int_order_items_enriched": "Order items enriched with product and seller attributes",
    "int_orders_enriched": "Orders enriched with customer and timing metrics",
    "int_customer_orders": "Customer-level order rollup",
}


class ModelSet:
    """Lazily built models over a set of raw tables."""

    def __init__(self, raw: RawTables):
        self.raw = raw
        self.spark = raw.spark

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str) -> "ModelSet":
        return cls(RawTables.open(spark, source_dir))

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.customers)

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return staging.stg_geolocation(self.raw.geolocation)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw.orders)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw.order_items)

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return staging.stg_order_payments(self.raw.order_payments)

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return staging.stg_order_reviews(self.raw.order_reviews)

    @cached_property
    def stg_order_status_events(self) -> DataFrame:
        return staging.stg_order_status_events(self.stg_orders)

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw.sellers)

    @cached_property
    def stg_product_category_translation(self) -> DataFrame:
        return staging.stg_product_category_translation(self.raw.product_category_translation)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw.products)

    # intermediate
    @cached_property
    def int_orders_enriched(self) -> DataFrame:
        return intermediate.int_orders_enriched(self.stg_orders, self.stg_customers)

    @cached_property
    def int_order_items_enriched(self) -> DataFrame:
        return intermediate.int_order_items_enriched(
            self.stg_order_items, self.stg_products, self.stg_product_category_translation,
            self.stg_sellers,
        )

    @cached_property
    def int_customer_orders(self) -> DataFrame:
        return intermediate.int_customer_orders(self.int_orders_enriched)

    # marts
    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers, self.int_customer_orders)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products, self.stg_product_category_translation)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return marts.dim_sellers(self.stg_sellers)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return marts.dim_dates(self.spark)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(
            self.int_orders_enriched, self.int_order_items_enriched, self.stg_order_payments,
            self.stg_order_reviews,
        )

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return marts.fct_order_items(self.int_order_items_enriched)

    @cached_property
    def fct_payments(self) -> DataFrame:
        return marts.fct_payments(self.stg_order_payments)

    def model(self, name: str) -> DataFrame:
        if name not in LAYER_OF:
            raise KeyError(f"unknown model {name!r}")
        return getattr(self, name)


def publish_mart(df: DataFrame, model: str, base: str = DEFAULT_BASE) -> DataFrame:
    """Replace mart table ``<base>_marts.<model>`` with ``df`` and return it read back."""
    return replace_table(df, f"{layer_database(base, LAYER_OF[model])}.{model}")


# Jobs: (spark, folder of raw tables) -> DataFrame.

def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of customers, every row kept."""
    return ModelSet.open(spark, source_dir).stg_customers


def stg_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of the zip-prefix geolocation list, every row kept."""
    return ModelSet.open(spark, source_dir).stg_geolocation


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of orders with renamed, typed milestone timestamps."""
    return ModelSet.open(spark, source_dir).stg_orders


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of item lines with exact money amounts."""
    return ModelSet.open(spark, source_dir).stg_order_items


def stg_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of payments with typed counters and exact amounts."""
    return ModelSet.open(spark, source_dir).stg_order_payments


def stg_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of reviews with typed score and timestamps, text unchanged."""
    return ModelSet.open(spark, source_dir).stg_order_reviews


def stg_order_status_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-order status row with its five milestone timestamps."""
    return ModelSet.open(spark, source_dir).stg_order_status_events


def stg_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of sellers."""
    return ModelSet.open(spark, source_dir).stg_sellers


def stg_product_category_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of the category name translation."""
    return ModelSet.open(spark, source_dir).stg_product_category_translation


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging view of products."""
    return ModelSet.open(spark, source_dir).stg_products


def int_orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with buyer identity, location and approval and delivery durations."""
    return ModelSet.open(spark, source_dir).int_orders_enriched


def int_order_items_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item lines with product attributes, English category, seller location, gross amount."""
    return ModelSet.open(spark, source_dir).int_order_items_enriched


def int_customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count and first and last purchase per customer_id."""
    return ModelSet.open(spark, source_dir).int_customer_orders


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with order history, written as a replaced mart table."""
    return publish_mart(ModelSet.open(spark, source_dir).dim_customers, "dim_customers")


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with English category, written as a replaced mart table."""
    return publish_mart(ModelSet.open(spark, source_dir).dim_products, "dim_products")


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension, written as a replaced mart table."""
    return publish_mart(ModelSet.open(spark, source_dir).dim_sellers, "dim_sellers")


def dim_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension 2016-01-01..2019-12-31, written as a replaced mart table."""
    return publish_mart(ModelSet.open(spark, source_dir).dim_dates, "dim_dates")


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact, written as a replaced mart table."""
    return publish_mart(ModelSet.open(spark, source_dir).fct_orders, "fct_orders")


def fct_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order item fact with hash key, written as a replaced mart table."""
    return publish_mart(ModelSet.open(spark, source_dir).fct_order_items, "fct_order_items")


def fct_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment fact with hash key, written as a replaced mart table."""
    return publish_mart(ModelSet.open(spark, source_dir).fct_payments, "fct_payments")
