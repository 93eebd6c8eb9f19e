"""Order-level building blocks shared by many reports.

Raw extracts can hold repeated rows and several versions of one order; these
helpers reduce them to one row per order (or per order and person) before
anything is joined, so repeated rows never multiply measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import non_null_count, year_month
from emporium.schemas import ORDER_TIMESTAMPS


def order_purchase_times(staged_orders: DataFrame) -> DataFrame:
    """One row per non-NULL order_id: its earliest purchase time and that time's UTC month."""
    return (
        staged_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("order_purchase_ts").alias("purchase_ts"))
        .withColumn("year_month", year_month("purchase_ts"))
    )


def order_persons(staged_orders: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Distinct (person, order_id, purchase time) for orders whose customer_id names a person.

    A person is a non-NULL customer_unique_id of the customer rows matching the
    order's customer_id. Repeated rows collapse; versions with different
    purchase times stay apart.
    """
    people = staged_customers.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_id", "customer_unique_id"
    ).distinct()
    return (
        staged_orders.where(F.col("order_id").isNotNull())
        .select("order_id", "customer_id", "order_purchase_ts")
        .join(people, "customer_id")
        .select("customer_unique_id", "order_id", "order_purchase_ts")
        .distinct()
    )


def version_rank(raw_orders: DataFrame) -> Column:
    """The struct whose maximum marks an order's current version.

    Most non-NULL milestone timestamps first, then the greatest status (byte
    order), then the greatest customer_id (NULL lowest), then the greatest
    remaining values, which makes the choice total and independent of row
    order.
    """
    rest = [c for c in raw_orders.columns if c not in ("order_id", "order_status", "customer_id")]
    return F.struct(
        non_null_count(*ORDER_TIMESTAMPS).alias("filled"),
        F.col("order_status").alias("order_status"),
        F.col("customer_id").alias("customer_id"),
        *[F.col(c).alias(c) for c in rest],
    )


def latest_versions(raw_orders: DataFrame) -> DataFrame:
    """One current row per non-NULL order_id from an extract with repeats and versions.

    The choice is one ``max`` over a struct per order, so it aggregates
    partially in every task instead of sorting whole groups. The struct holds
    every other column, so each value is shuffled once.
    """
    best = (
        raw_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(version_rank(raw_orders)).alias("_best"))
    )
    return best.select(*[c if c == "order_id" else F.col(f"_best.{c}").alias(c) for c in raw_orders.columns])
