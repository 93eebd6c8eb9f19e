"""Table profiling: ordered preview, per-column shape, numeric summary statistics.

Each profile is one aggregation over the table (partial per task, merged once)
followed by an unpivot of the single result row; no table data reaches the
Spark driver beyond the result itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows under ``order_by`` then the remaining columns, ascending, NULLs last.

    ``orderBy().limit()`` plans as a per-task top-n and one merge, not a full sort.
    """
    keys = list(order_by) + [c for c in df.columns if c not in order_by]
    ordering = [F.col(c).asc_nulls_last() for c in keys]
    head = df.orderBy(*ordering).limit(n)
    numbered = head.withColumn("row_num", F.row_number().over(Window.orderBy(*ordering)))
    return numbered.select("row_num", *df.columns)


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type name, non-NULL count and table row count."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)
    ]
    counted = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").cast("bigint").alias("non_null"),
            F.col("_rows").cast("bigint").alias("row_count"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return counted.select(F.inline(F.array(*entries)))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def exact_quantiles(
    values: DataFrame, fractions: list[float], buckets: int = 64, accuracy: int = 10_000
) -> DataFrame:
    """Exact quantiles per ``column_name`` of a long (column_name, value) frame.

    Quantile q is the linear interpolation between the sorted values at
    0-based positions floor(q*(n-1)) and ceil(q*(n-1)). Values are first
    reduced to one row per distinct value with its count; a sketch pass cuts
    each column into ``buckets`` value ranges; running counts are computed
    inside each range (one bounded window per range) and shifted by the
    counts of the ranges before it (a summary of ``buckets`` rows per
    column). No task ever holds a whole column. Returns column_name and one
    column ``q<i>`` per fraction.
    """
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    cuts = [i / buckets for i in range(1, buckets)]
    # One row per column: sketch boundaries and the exact number of values.
    summary = values.groupBy("column_name").agg(
        F.percentile_approx("value", cuts, accuracy).alias("bounds"),
        F.count(F.lit(1)).alias("total"),
    )
    placed = counts.join(F.broadcast(summary), "column_name").withColumn(
        "bucket", F.size(F.filter("bounds", lambda b: b < F.col("value")))
    )
    running = Window.partitionBy("column_name", "bucket").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = placed.withColumn("cum", F.sum("n").over(running))
    before = Window.partitionBy("column_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("column_name", "bucket").agg(F.sum("n").alias("bucket_n"))
        .withColumn("offset", F.coalesce(F.sum("bucket_n").over(before), F.lit(0)))
        .select("column_name", "bucket", "offset")
    )
    ranked = local.join(F.broadcast(offsets), ["column_name", "bucket"]).select(
        "column_name", "value",
        (F.col("offset") + F.col("cum") - F.col("n")).alias("first_rank"),
        (F.col("offset") + F.col("cum") - 1).alias("last_rank"),
    )
    targets = summary.select(
        "column_name",
        F.explode(F.array(*[
            F.struct(
                F.lit(i).alias("idx"),
                (F.lit(q) * (F.col("total") - 1)).alias("pos"),
            )
            for i, q in enumerate(fractions)
        ])).alias("t"),
    ).select(
        "column_name", "t.idx", "t.pos",
        F.floor("t.pos").alias("lo"), F.ceil("t.pos").alias("hi"),
    )

    def value_at(rank_col: str, name: str) -> DataFrame:
        hit = ranked.join(
            F.broadcast(targets),
            (ranked["column_name"] == targets["column_name"])
            & (targets[rank_col] >= ranked["first_rank"]) & (targets[rank_col] <= ranked["last_rank"]),
        )
        return hit.select(ranked["column_name"], "idx", "pos", "lo", F.col("value").alias(name))

    both = value_at("lo", "v_lo").join(value_at("hi", "v_hi"), ["column_name", "idx", "pos", "lo"])
    interpolated = both.select(
        "column_name", "idx",
        (F.col("v_lo") + (F.col("pos") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))).alias("q"),
    )
    return interpolated.groupBy("column_name").agg(*[
        F.max(F.when(F.col("idx") == i, F.col("q"))).alias(f"q{i}") for i in range(len(fractions))
    ])


def profile_numeric(df: DataFrame, exact: bool = True, accuracy: int = 100_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of every numeric column.

    Quartiles interpolate linearly between sorted values at position
    q*(count-1), exactly by default (:func:`exact_quantiles`), or from a
    bounded-memory sketch with ``exact=False`` (rank error at most 1/``accuracy``).
    """
    cols = numeric_columns(df)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value"))
        for c in cols
    ]
    values = df.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())
    stats = values.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    fractions = [0.25, 0.5, 0.75]
    if exact:
        quartiles = exact_quantiles(values, fractions)
    else:
        quartiles = values.groupBy("column_name").agg(
            F.percentile_approx("value", fractions, accuracy).alias("_q")
        ).select("column_name", *[F.col("_q")[i].cast("double").alias(f"q{i}") for i in range(3)])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (
        names.join(stats, "column_name", "left").join(quartiles, "column_name", "left")
        .select(
            "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            "mean", "std", "min",
            F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max",
        )
    )
