"""Skew-safe building blocks used by several reports.

A single key (one reseller, one seller, one zip prefix, one state) may hold a
large share of all rows. A window partitioned by such a key sorts that whole
share in one task, so the helpers here split hot groups first and only bring
together bounded, pre-reduced rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_buckets: int = 32,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order_cols`` (a total order), ranked 1..k.

    Each group is first split into ``salt_buckets`` pieces by a hash of the
    row; the top ``k`` of every piece survive, and only those (at most
    ``k * salt_buckets`` rows per group) are ranked together.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    survivors = salted.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (
        survivors.drop("_salt", "_local")
        .withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= k)
    )


def previous_in_sequence(
    df: DataFrame,
    group_col: str,
    time_col: str,
    tie_col: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add ``previous_<tie_col>`` and ``previous_<time_col>``: the row before each row in its group.

    Rows of a group are ordered by (``time_col``, ``tie_col``), which must be
    unique within the group. Instead of one window over a whole group, rows are
    cut into time buckets: the predecessor inside a bucket comes from a window
    over (group, bucket); the first row of a bucket takes the last row of the
    group's previous non-empty bucket, found from one summary row per bucket.
    A hot group therefore never sorts more than one bucket in one task.
    """
    prev_tie, prev_time = f"previous_{tie_col}", f"previous_{time_col}"
    bucketed = df.withColumn("_bucket", F.floor(F.unix_seconds(F.col(time_col)) / bucket_seconds))
    inner = Window.partitionBy(group_col, "_bucket").orderBy(time_col, tie_col)
    within = (
        bucketed.withColumn(prev_tie, F.lag(tie_col).over(inner))
        .withColumn(prev_time, F.lag(time_col).over(inner))
    )
    last = bucketed.groupBy(group_col, "_bucket").agg(
        F.max(F.struct(F.col(time_col).alias("t"), F.col(tie_col).alias("k"))).alias("_last")
    )
    across = Window.partitionBy(group_col).orderBy("_bucket")
    carried = last.select(
        group_col, "_bucket", F.lag("_last").over(across).alias("_carry")
    )
    return (
        within.join(carried, [group_col, "_bucket"], "left")
        .withColumn(prev_tie, F.coalesce(F.col(prev_tie), F.col("_carry.k")))
        .withColumn(prev_time, F.coalesce(F.col(prev_time), F.col("_carry.t")))
        .drop("_bucket", "_carry")
    )


def sums_before(rows: DataFrame, group_col: str, time_col: str, values: Sequence[str], bucket_seconds: int = 3600) -> DataFrame:
    """``rows`` with each of ``values`` replaced by its sum over the group's rows of strictly earlier times.

    Only rows of one group and time bucket are sorted together; what earlier buckets hold comes
    from one row of sums for each, so a group with a large share of all rows is spread over many tasks.
    """
    rows = rows.withColumn("_time", F.unix_micros(time_col))
    rows = rows.withColumn("_bucket", F.floor(F.col("_time") / (bucket_seconds * 1_000_000)))
    inner = Window.partitionBy(group_col, "_bucket").orderBy("_time").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy(group_col, "_bucket").agg(*(F.sum(v).alias(v) for v in values))
    buckets = buckets.select(group_col, "_bucket", *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values))
    within = rows.select(*(c for c in rows.columns if c not in values), *(
        F.coalesce(F.sum(v).over(inner), F.lit(0)).alias(v) for v in values))
    summed = within.join(buckets, [group_col, "_bucket"])
    return summed.withColumns({v: F.col(v) + F.col(f"_{v}") for v in values}).drop("_time", "_bucket", *(f"_{v}" for v in values))


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    The frame is persisted for the check so a small frame is computed once;
    beyond the bound the cached copy is released, the frame is returned
    unhinted and joins shuffle normally (with adaptive skew splitting).
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if kept.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(kept)
    kept.unpersist()
    return df
