"""Approximate and sampled answers that stay cheap at any data size.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
sketches; both are built per task and merged, so memory per group is bounded
whatever the group's size. Sampling decides per row from a hash of the row's
key and a seed, so the sample does not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.orders import order_purchase_times
from emporium.operators.reports import delivered_orders


def approx_distinct_buyers_monthly(
    staged_orders: DataFrame, staged_customers: DataFrame, relative_sd: float = 0.01
) -> DataFrame:
    """Estimated distinct buying persons per purchase month (HyperLogLog++)."""
    months = order_purchase_times(staged_orders).select("order_id", "year_month")
    people = staged_customers.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_id", "customer_unique_id"
    )
    return (
        staged_orders.where(F.col("order_id").isNotNull()).select("order_id", "customer_id")
        .join(people, "customer_id")
        .join(months, "order_id")
        .groupBy("year_month")
        .agg(F.approx_count_distinct("customer_unique_id", relative_sd).cast("bigint").alias("approx_buyers"))
    )


def approx_delivery_days_quantiles(orders_enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact n and approximate 50th, 90th and 99th percentile of delivery days per state."""
    q = F.percentile_approx("days_to_deliver", [0.5, 0.9, 0.99], accuracy)
    return (
        delivered_orders(orders_enriched)
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
        .select(
            "customer_state", "n",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def top_products_by_rows(staged_items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most item rows and their row counts.

    Counts come from a hash aggregation that combines per task before the
    shuffle and spills instead of growing without bound, so the estimate is
    the exact count; the top ``k`` is then taken per task and merged once.
    """
    counts = staged_items.groupBy("product_id").agg(F.count(F.lit(1)).cast("bigint").alias("est_rows"))
    return counts.orderBy(F.col("est_rows").desc(), F.col("product_id").asc()).limit(k)


def hash_fraction(*cols, seed: int) -> F.Column:
    """A number in [0, 1) fixed by the values of ``cols`` and ``seed``."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 31)) / float(1 << 31)


def stratified_order_sample(orders_enriched: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Each (order, state) of the population kept independently with probability ``fraction``.

    Every state is sampled at the same rate, so each stratum keeps about
    ``fraction`` of its orders; the same seed and input give the same rows.
    """
    population = (
        orders_enriched.where(F.col("order_id").isNotNull() & F.col("customer_state").isNotNull())
        .select("order_id", "customer_state").distinct()
    )
    return population.where(hash_fraction(F.col("order_id"), F.col("customer_state"), seed=seed) < fraction)
