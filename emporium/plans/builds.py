"""Comparing one build of the warehouse with another, row by row."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emporium.plans.models import MART_MODELS
from emporium.sources.catalog import fresh_table, layer_database, replace_table

# Repeats of one row that a step of the repetition makes at a time.
REPEATS = 10_000


def count_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every different row of two tables with the same columns as ``row``, and how often each has it.

    Rows are equal if all values are, NULL included. Both tables are grouped in one pass; repeated rows are
    counted before they are shuffled.
    """
    if before.dtypes != after.dtypes:
        raise ValueError(f"the tables have different columns: {before.dtypes} and {after.dtypes}")

    def marked(table: DataFrame, old: int) -> DataFrame:
        row = F.struct(*(F.col(f"`{c}`") for c in table.columns)).alias("row")
        return table.select(row, F.lit(old).alias("old"), F.lit(1 - old).alias("new"))

    return marked(before, 1).unionAll(marked(after, 0)).groupBy("row").agg(
        F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"))


def compare_tables(before: DataFrame, after: DataFrame, changes: str, root: str | None = None) -> dict[str, int]:
    """Write the removed and added rows, repeats included, to table ``changes`` and return the counts.

    The table has the columns of the compared ones after ``change`` ('removed' or 'added'). A row found a times before and b
    times after counts min(a, b) times as unchanged; a changed row is one removed and one added.
    """
    spark, seen = before.sparkSession, Observation(f"compared_{uuid.uuid4().hex[:8]}")
    same, more = F.least("rows_before", "rows_after"), F.col("rows_after") - F.col("rows_before")
    sums = {"rows_before": F.col("rows_before"), "rows_after": F.col("rows_after"), "rows_unchanged": same,
            "rows_removed": F.col("rows_before") - same, "rows_added": F.col("rows_after") - same}
    counted = count_rows(before, after).observe(seen, *(F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in sums.items()))
    changed = counted.where(more != 0).select(
        F.when(more > 0, "added").otherwise("removed").alias("change"), "row", F.abs(more).alias("times"))
    steps = F.explode(F.sequence(F.lit(0), F.floor((F.col("times") - 1) / REPEATS))).alias("step")
    repeats = F.sequence(F.lit(1), F.least(F.lit(REPEATS), F.col("times") - F.col("step") * REPEATS))
    repeated = changed.select("change", "row", "times", steps).select("change", "row", F.explode(repeats))
    replace_table(repeated.select("change", "row.*"), changes, root=root, columns_may_change=True)
    return {name: int(value) for name, value in seen.get.items()}


def compare_builds(spark: SparkSession, before: str, after: str, models: list[str] = MART_MODELS) -> DataFrame:
    """How many rows of each mart of build ``before`` are gone, new or unchanged in build ``after`` (base names).

    The changed rows go to tables named after the marts in the database ``<after>_changes``. Both builds are only read.
    """
    columns = ["rows_before", "rows_after", "rows_removed", "rows_added", "rows_unchanged"]
    rows = []
    for model in models:
        old, new = (fresh_table(spark, f"{layer_database(base, 'marts')}.{model}") for base in (before, after))
        counts = compare_tables(old, new, f"{layer_database(after, 'changes')}.{model}")
        rows.append((model, *(counts[c] for c in columns)))
    return spark.createDataFrame(rows, f"model_name string, {' bigint, '.join(columns)} bigint")
