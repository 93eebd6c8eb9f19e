"""Version-aware jobs: status history, incremental order-fact merges."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

from emporium.operators import versions
from emporium.operators.versions import MERGED_COLUMNS, OrderChildren
from emporium.plans.models import DEFAULT_BASE, ModelSet
from emporium.sources.catalog import BUCKET_COLUMN, fresh_table, upsert_bucketed
from emporium.sources.raw import RawTables


def order_children(raw: RawTables) -> OrderChildren:
    return OrderChildren(
        items=raw.order_items, products=raw.products, translation=raw.product_category_translation,
        sellers=raw.sellers, payments=raw.order_payments, reviews=raw.order_reviews,
    )


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's status periods (valid_from, valid_to, is_current) from the raw extract."""
    raw = ModelSet.open(spark, source_dir).raw
    return versions.status_history(versions.merge_status_history(None, raw.orders))


def merge_order_batches(
    spark: SparkSession, batches: Iterable[DataFrame], target: str, children: OrderChildren
) -> DataFrame:
    """Merge raw order batches one after another into the order fact table ``target``.

    Each merge rewrites only the order-id hash buckets the batch touches and
    re-points those partitions when written, so a stop between batches loses
    nothing and rerunning a batch changes nothing. The batches of a list share
    one reading of the child tables; batches that are made one by one, as by a
    generator, are each measured on the child tables as they are by then.
    """
    totals = None
    if isinstance(batches, list) and len(batches) > 1:
        totals = versions.totals_of_batches(batches, children).persist(StorageLevel.DISK_ONLY)
    try:
        for batch in batches:
            upsert_bucketed(
                versions.incoming_versions(batch, children, totals), target, ["order_id"],
                resolve=versions.keep_higher_version,
            )
    finally:
        if totals is not None:
            totals.unpersist()
    return fresh_table(spark, target).select(*MERGED_COLUMNS)


def merged_orders_table(base: str = DEFAULT_BASE) -> str:
    return f"{base}_marts.fct_orders_merged"


def update_status_history(spark: SparkSession, extract: DataFrame, table: str) -> DataFrame:
    """Add one raw extract's status observations to ``table`` and return the status periods.

    Observations are keyed by (order_id, order_status, observed_at), so a
    repeated extract adds nothing; only the hash buckets of the extract's
    orders are rewritten. Periods are derived from all observations kept.
    """
    upsert_bucketed(
        versions.status_observations(extract), table, ["order_id", "order_status", "observed_at"]
    )
    kept = fresh_table(spark, table).drop(BUCKET_COLUMN)
    return versions.status_history(kept)
