"""Data-quality and profiling jobs: (spark, folder of raw tables) -> DataFrame."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

from emporium.operators import profile, quality
from emporium.plans.models import DEFAULT_BASE, ModelSet
from emporium.schemas import RAW_TABLES
from emporium.sources.catalog import replace_table, replace_table_counted


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of stg_orders whose customer_id is NULL (empty when the check passes)."""
    return quality.check_not_null(ModelSet.open(spark, source_dir).stg_orders, "customer_id")


def unique_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values of stg_orders.order_id found in more than one row."""
    return quality.check_unique(ModelSet.open(spark, source_dir).stg_orders, "order_id")


def relationship_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """stg_orders rows whose customer_id names no stg_customers row."""
    m = ModelSet.open(spark, source_dir)
    return quality.check_relationships(m.stg_orders, "customer_id", m.stg_customers, "customer_id")


def orphan_references_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan rows and keys for every relationship between raw tables."""
    raw = ModelSet.open(spark, source_dir).raw
    parts = [
        quality.orphan_counts(rel, raw.table(rel.child_table), raw.table(rel.parent_table))
        for rel in quality.RAW_RELATIONSHIPS
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows and repeated first-column values per raw table."""
    raw = ModelSet.open(spark, source_dir).raw
    return reduce(DataFrame.unionByName, [quality.duplicate_counts(n, raw.table(n)) for n in RAW_TABLES])


def load_row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total rows of each raw table."""
    raw = ModelSet.open(spark, source_dir).raw
    return reduce(DataFrame.unionByName, [quality.row_count(n, raw.table(n)) for n in RAW_TABLES])


def dedupe_raw_tables(spark: SparkSession, source_dir: str, base: str = DEFAULT_BASE) -> DataFrame:
    """Write each raw table without exact repeated rows to ``<base>_deduped``; report rows kept."""
    raw = ModelSet.open(spark, source_dir).raw
    database = f"{base}_deduped"

    def write(name: str) -> tuple[str, int]:
        _, rows = replace_table_counted(raw.table(name).distinct(), f"{database}.{name}")
        return name, rows

    # The tables are independent, so their writes run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(RAW_TABLES)) as pool:
        kept = list(pool.map(write, RAW_TABLES))
    return spark.createDataFrame(kept, "table_name string, kept_rows bigint")


def validate_orders_quarantine(spark: SparkSession, source_dir: str, base: str = DEFAULT_BASE) -> DataFrame:
    """Split raw orders into accepted and quarantined tables; return the quarantine.

    The flagged orders are computed once and persisted for both writes.
    """
    raw = ModelSet.open(spark, source_dir).raw
    flagged = quality.quarantine_reasons(raw.orders, raw.customers).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        replace_table(flagged.where("reason IS NULL").drop("reason"), f"{base}_validated.orders_accepted")
        quarantine = replace_table(
            flagged.where("reason IS NOT NULL"), f"{base}_validated.orders_quarantine"
        )
    finally:
        flagged.unpersist()
    return quarantine


def preview_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """First five raw orders by purchase time, order id and status."""
    raw = ModelSet.open(spark, source_dir).raw
    return profile.preview(raw.orders, ["order_purchase_timestamp", "order_id", "order_status"], 5)


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape and non-NULL counts per column of raw_order_reviews."""
    return profile.profile_columns(ModelSet.open(spark, source_dir).raw.order_reviews)


def profile_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of the numeric columns of raw_order_items."""
    return profile.profile_numeric(ModelSet.open(spark, source_dir).raw.order_items)
