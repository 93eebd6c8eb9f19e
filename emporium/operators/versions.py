"""Order versions over time: incremental merge into the order fact, and status history.

Raw extracts re-send orders as they progress. The merge keeps one row per
order: a new version replaces the stored one when it ranks at least as high
under the current-version order (more milestones, then greater status,
customer id and values), which makes the result independent of how the
versions are split into batches or in which order the batches arrive, and
reapplying a batch changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import utc_date, whole_days
from emporium.operators import intermediate, marts, staging
from emporium.operators.orders import latest_versions, version_rank
from emporium.schemas import RAW_SCHEMAS
from emporium.sources.catalog import BUCKET_COLUMN

# What an order's items, payments and reviews add to its row.
TOTALS = ["total_order_amount", "total_payment_amount", "avg_review_score"]
MERGED_COLUMNS = [
    "order_id", "customer_id", "order_date", "order_status", "order_purchase_ts",
    "order_delivered_customer_ts", "days_to_deliver", "days_delivery_vs_estimate", *TOTALS,
]


# Order statuses from first to last.
LIFE_CYCLE = ["created", "approved", "invoiced", "processing", "shipped", "delivered", "unavailable", "canceled"]


@dataclass
class OrderChildren:
    """The tables an order fact row is measured from (read whole)."""

    items: DataFrame
    products: DataFrame
    translation: DataFrame
    sellers: DataFrame
    payments: DataFrame
    reviews: DataFrame


def child_totals(ids: DataFrame, children: OrderChildren) -> list[DataFrame]:
    """Amounts of items, amounts of payments and mean review scores of the orders in ``ids``, a row per order each.

    Child tables are narrowed to these orders with a semi join before
    they are enriched and aggregated, so a small batch reads the children but
    aggregates only its own orders.
    """
    items = intermediate.int_order_items_enriched(
        staging.stg_order_items(children.items.join(ids, "order_id", "left_semi")),
        staging.stg_products(children.products),
        staging.stg_product_category_translation(children.translation),
        staging.stg_sellers(children.sellers),
    )
    payments = staging.stg_order_payments(children.payments.join(ids, "order_id", "left_semi"))
    reviews = staging.stg_order_reviews(children.reviews.join(ids, "order_id", "left_semi"))
    return [marts.order_item_totals(items), marts.order_payment_totals(payments), marts.order_review_scores(reviews)]


def totals_of_batches(raw_batches: list[DataFrame], children: OrderChildren) -> DataFrame:
    """One row with all child totals for each order of ``raw_batches`` that has any, for merges that share them."""
    ids = reduce(DataFrame.unionByName, [staging.stg_orders(batch).select("order_id") for batch in raw_batches])
    parts = child_totals(ids.distinct(), children)
    stacked = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)
    return stacked.groupBy("order_id").agg(*[F.max(c).alias(c) for c in TOTALS])


def measure_versions(chosen: DataFrame, children: OrderChildren, totals: DataFrame | None = None) -> DataFrame:
    """Order fact columns for one current raw row per order, plus its ``_rank``.

    ``totals`` are those of :func:`totals_of_batches`, if they are known already.
    """
    orders = staging.stg_orders(chosen)
    as_sent = orders.toDF(*RAW_SCHEMAS["raw_orders"].names)
    orders = as_sent.withColumn("_rank", version_rank(as_sent)).toDF(*orders.columns, "_rank")
    for part in child_totals(orders.select("order_id"), children) if totals is None else [totals]:
        orders = orders.join(part, "order_id", "left")
    return orders.select(
        "order_id", "customer_id", utc_date("order_purchase_ts").alias("order_date"), "order_status",
        "order_purchase_ts", "order_delivered_customer_ts",
        whole_days("order_purchase_ts", "order_delivered_customer_ts").alias("days_to_deliver"),
        whole_days("order_estimated_delivery_ts", "order_delivered_customer_ts").alias("days_delivery_vs_estimate"),
        *TOTALS, "_rank",
    )


def incoming_versions(raw_batch: DataFrame, children: OrderChildren, totals: DataFrame | None = None) -> DataFrame:
    """The batch's current version of each order, measured, with its ``_rank``."""
    return measure_versions(latest_versions(raw_batch), children, totals)


def keep_higher_version(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per order, the row whose ``_rank`` is highest; of equals the incoming one, whose amounts are newer.

    Rows of a bucketed table are gathered by bucket, which serves both this choice and the writing of the buckets.
    """
    combined = current.select(*incoming.columns, F.lit(False).alias("_new")).unionByName(
        incoming.withColumn("_new", F.lit(True)))
    keys = ["order_id"]
    if BUCKET_COLUMN in incoming.columns:
        combined, keys = combined.repartition(BUCKET_COLUMN), [BUCKET_COLUMN, "order_id"]
    values = [c for c in incoming.columns if c not in (*keys, "_rank")]
    best = combined.groupBy(*keys).agg(F.max(F.struct("_rank", "_new", *values)).alias("_best"))
    return best.select(*[c if c in keys else F.col(f"_best.{c}").alias(c) for c in incoming.columns])


def merge_batch(target: DataFrame | None, raw_batch: DataFrame, children: OrderChildren) -> DataFrame:
    """The target after merging one raw batch: per order, the higher-ranked version wins."""
    incoming = incoming_versions(raw_batch, children)
    return incoming if target is None else keep_higher_version(target, incoming)


def status_observations(raw_orders: DataFrame) -> DataFrame:
    """Distinct (order_id, order_status, observed_at) seen in an extract.

    A version is dated by its latest reached milestone (purchase, approval,
    carrier pickup or delivery), i.e. when that status became true.
    """
    reached = F.greatest(
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date",
    )
    return (
        raw_orders.where(F.col("order_id").isNotNull() & F.col("order_status").isNotNull())
        .select("order_id", "order_status", reached.alias("observed_at"))
        .where(F.col("observed_at").isNotNull())
        .distinct()
    )


def status_history(observations: DataFrame) -> DataFrame:
    """Validity periods per order: each status is valid from its observation to the next one.

    Of statuses observed at the same time the last in an order's life counts.
    Consecutive observations with the same status collapse into one period.
    The window holds one order's versions, a handful of rows.
    """
    stage = F.array_position(F.array(*map(F.lit, LIFE_CYCLE)), F.col("order_status"))
    observations = observations.groupBy("order_id", "observed_at").agg(
        F.max(F.struct(stage.alias("stage"), "order_status"))["order_status"].alias("order_status"))
    w = Window.partitionBy("order_id").orderBy("observed_at")
    ordered = observations.withColumn("_prev", F.lag("order_status").over(w))
    changes = ordered.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("order_status")))
    w2 = Window.partitionBy("order_id").orderBy("observed_at")
    return changes.select(
        "order_id", "order_status",
        F.col("observed_at").alias("valid_from"),
        F.lead("observed_at").over(w2).alias("valid_to"),
        F.row_number().over(w2).cast("int").alias("version"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_status_history(previous_observations: DataFrame | None, extract: DataFrame) -> DataFrame:
    """All observations kept so far plus the new extract's, without repeats."""
    new = status_observations(extract)
    if previous_observations is None:
        return new
    return previous_observations.select(*new.columns).unionByName(new).distinct()
