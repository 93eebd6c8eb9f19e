"""Erasing personal data of people who haven't bought for a long time."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans.models import DEFAULT_BASE
from emporium.sources.catalog import fresh_table, replace_table
from emporium.sources.cleanup import remove_old_versions, unused_versions

log = logging.getLogger(__name__)


def _emptied(table: DataFrame, columns: list[str], where: Column) -> DataFrame:
    return table.withColumns({c: F.when(~where, F.col(c)) for c in columns})


def anonymized(customers: DataFrame, orders: DataFrame, reviews: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Customers without identity and place of inactive persons, and reviews without what these wrote.

    A person (customer_unique_id) is inactive without an order purchased at or after ``cutoff``. A review is
    emptied if its order belongs to inactive persons only. All rows stay, and so do customer_id and
    state, which sales figures need. Anonymous customers are nobody's, so a second run changes nothing.
    """
    persons = customers.where("customer_unique_id is not null").select("customer_id", "customer_unique_id").distinct()
    recent = (F.col("order_purchase_timestamp") >= F.lit(cutoff).cast("timestamp")).alias("recent")
    bought = orders.select("order_id", "customer_id", recent).join(persons, "customer_id")
    active = bought.where("recent").select("customer_unique_id").distinct().withColumn("active", F.lit(True))
    known = customers.join(active, "customer_unique_id", "left").select(*customers.columns, "active")
    gone = F.col("customer_unique_id").isNotNull() & F.col("active").isNull()
    customers_left = _emptied(known, ["customer_unique_id", "customer_zip_code_prefix", "customer_city"], gone).drop("active")

    owners = bought.join(active, "customer_unique_id", "left").groupBy("order_id").agg(F.max("active").alias("active"))
    owners = owners.where("active is null").select("order_id", F.lit(True).alias("gone"))
    written = reviews.join(owners, "order_id", "left")
    reviews_left = _emptied(written, ["review_comment_title", "review_comment_message"],
                            F.coalesce("gone", F.lit(False))).select(*reviews.columns)
    return customers_left, reviews_left


def anonymize_inactive(spark: SparkSession, cutoff: str, base: str = DEFAULT_BASE) -> DataFrame:
    """Replace ``raw_customers`` and ``raw_order_reviews`` of database ``base`` by their anonymized rows; return the customers.

    Reviews come first: if the job stops in between, the next run still finds whose they are. Former
    versions of both tables that this process has written are removed. Those that earlier processes have left still hold
    the values and are logged as warnings; remove them by hand.
    """
    tables = {name: fresh_table(spark, f"{base}.{name}") for name in ("raw_customers", "raw_orders", "raw_order_reviews")}
    customers, reviews = anonymized(*tables.values(), cutoff)
    for name, rows in (("raw_order_reviews", reviews), ("raw_customers", customers)):
        replace_table(rows, f"{base}.{name}", columns_may_change=True)
    for name in ("raw_order_reviews", "raw_customers"):
        remove_old_versions(spark, f"{base}.{name}")
        for version in unused_versions(spark, f"{base}.{name}"):
            log.warning("version %s of %s.%s still holds the removed values", version, base, name)
    return fresh_table(spark, f"{base}.raw_customers")
