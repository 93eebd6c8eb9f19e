"""Data-quality checks: not-null, unique and relationship rules, and raw-table audits.

A check returns its violations and passes when there are none. The suite
reduces each check to one count and unions the counts, so all checks run in
one Spark job instead of one job per check.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, repeats kept."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value of ``column`` found in more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no ``parent.field`` value."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str  # not_null, unique or relationships
    parent_model: str | None = None
    parent_column: str | None = None


# The declared checks on the warehouse models.
DECLARED_CHECKS: tuple[Check, ...] = (
    Check("stg_customers", "customer_id", "not_null"),
    Check("stg_customers", "customer_id", "unique"),
    Check("stg_orders", "order_id", "not_null"),
    Check("stg_orders", "order_id", "unique"),
    Check("stg_orders", "customer_id", "not_null"),
    Check("stg_orders", "customer_id", "relationships", "stg_customers", "customer_id"),
    Check("dim_customers", "customer_id", "not_null"),
    Check("dim_customers", "customer_id", "unique"),
    Check("dim_products", "product_id", "not_null"),
    Check("dim_products", "product_id", "unique"),
    Check("dim_sellers", "seller_id", "not_null"),
    Check("dim_sellers", "seller_id", "unique"),
    Check("fct_orders", "order_id", "not_null"),
    Check("fct_orders", "order_id", "unique"),
    Check("fct_orders", "customer_id", "not_null"),
    Check("fct_orders", "customer_id", "relationships", "dim_customers", "customer_id"),
    Check("fct_payments", "order_id", "not_null"),
)


def failure_count(check: Check, model: DataFrame, parent: DataFrame | None = None) -> DataFrame:
    """One row: the check's identity and its number of failures."""
    if check.kind == "not_null":
        # A filter lets Parquet skip row groups without NULLs, which a conditional count would read.
        counted = check_not_null(model, check.column).agg(F.count(F.lit(1)).alias("failures"))
    elif check.kind == "unique":
        counted = check_unique(model, check.column).agg(F.count(F.lit(1)).alias("failures"))
    elif check.kind == "relationships":
        if parent is None:
            raise ValueError(f"relationship check on {check.model}.{check.column} needs its parent")
        counted = check_relationships(model, check.column, parent, check.parent_column).agg(
            F.count(F.lit(1)).alias("failures")
        )
    else:
        raise ValueError(f"unknown check kind {check.kind!r}")
    return counted.select(
        F.lit(check.model).alias("model"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("check_name"),
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def check_report(checks, models) -> DataFrame:
    """Run every check against ``models`` (a name -> DataFrame mapping) as one job."""
    parts = [
        failure_count(c, models[c.model], models[c.parent_model] if c.parent_model else None)
        for c in checks
    ]
    return reduce(DataFrame.unionByName, parts)


@dataclass(frozen=True)
class Relationship:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


# Foreign keys between raw tables (none is enforced on load).
RAW_RELATIONSHIPS: tuple[Relationship, ...] = (
    Relationship("raw_orders", "customer_id", "raw_customers", "customer_id"),
    Relationship("raw_order_items", "order_id", "raw_orders", "order_id"),
    Relationship("raw_order_payments", "order_id", "raw_orders", "order_id"),
    Relationship("raw_order_reviews", "order_id", "raw_orders", "order_id"),
    Relationship("raw_order_items", "product_id", "raw_products", "product_id"),
    Relationship("raw_order_items", "seller_id", "raw_sellers", "seller_id"),
    Relationship(
        "raw_products", "product_category_name",
        "raw_product_category_translation", "product_category_name",
    ),
)


def orphan_counts(rel: Relationship, child: DataFrame, parent: DataFrame) -> DataFrame:
    """Orphan rows, orphan keys and NULL-key rows of one relationship.

    The child is first reduced to one row per key with its row count, so the
    join against the parent's distinct keys moves one row per key instead of
    every child row.
    """
    per_key = child.groupBy(F.col(rel.child_column).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    parent_keys = (
        parent.select(F.col(rel.parent_column).alias("_key"))
        .where(F.col("_key").isNotNull())
        .distinct()
        .withColumn("_has_parent", F.lit(True))
    )
    marked = per_key.join(parent_keys, "_key", "left")
    orphan = F.col("_key").isNotNull() & F.col("_has_parent").isNull()
    return marked.agg(
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).cast("bigint").alias("orphan_keys"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("null_rows"),
    ).select(
        F.lit(rel.child_table).alias("child_table"),
        F.lit(rel.child_column).alias("child_column"),
        F.lit(rel.parent_table).alias("parent_table"),
        F.lit(rel.parent_column).alias("parent_column"),
        "orphan_rows", "orphan_keys", "null_rows",
    )


def duplicate_counts(name: str, df: DataFrame) -> DataFrame:
    """Row count, distinct rows and repeated first-column values of one table.

    Rows are grouped exactly once over all columns (NULL equals NULL); the
    per-row counts are then rolled up by the first column.
    """
    first = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(first).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col(first).isNotNull() & (F.col("_rows") > 1)).cast("bigint").alias("repeated_keys"),
    ).select(
        F.lit(name).alias("table_name"), "row_count", "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"), "repeated_keys",
    )


def row_count(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count"
    )


def quarantine_reasons(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw orders with ``reason`` set when a declared order rule fails, else NULL.

    Rules: customer_id must not be NULL, and must name a known customer.
    """
    known = customers.select(F.col("customer_id").alias("_known")).where(
        F.col("_known").isNotNull()
    ).distinct()
    flagged = orders.join(known, orders["customer_id"] == known["_known"], "left")
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("null_customer_id"))
        .when(F.col("_known").isNull(), F.lit("unknown_customer"))
    )
    return flagged.select(*[orders[c] for c in orders.columns], reason.alias("reason"))
