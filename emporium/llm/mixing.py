"""A training mix of several sources in given proportions, by weighted fair queueing.

Every source sends its documents in shuffled order, and again from the start where it runs out.
A document is through at its virtual finish time: the words its source has sent by then, divided by
the words that the source is to send in all. Sorted by that time, the sources stay in
proportion over the whole mix. The total budget is used up at time 1, when each source has sent its
target; a document that is being sent at that moment is cut there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.storage import Scratch

WORD = r"[^\x20\x09-\x0D]+"
# Stretches of the shuffled order of a source, and of virtual time, that are sorted apart from one another.
STRETCHES = 4096


def weights_in_turn(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``: the weights dealt to the sources in alphabetical order (null last), again and again."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    return docs.select("source").distinct().select("source", weight.cast("double").alias("weight"))


def targets(sizes: DataFrame, weights: DataFrame, share: float, most: int) -> DataFrame:
    """``sizes`` (one row per source: source, source_size) with ``number``, 1 and up, and the words to take, ``target``.

    The targets add up to ``share`` times all words and go by weight, but none is above ``most`` times
    its source's size; the others share what is left by weight. A source of no or no positive weight
    has the target 0. There is one row for each source, so these windows stay small.
    """
    weights = weights.select(F.col("source").alias("named"), F.greatest("weight", F.lit(0.0)).alias("weight"))
    rows = sizes.join(weights, F.col("source").eqNullSafe(F.col("named")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"),
        (F.col("source_size") * most).cast("double").alias("cap"))
    # Sources reach their caps one by one as the level, words for each unit of weight, rises.
    full_at = F.when(F.col("weight") > 0, F.try_divide("cap", "weight"))
    rows = rows.withColumn("full_at", full_at)
    order = Window.orderBy(F.col("full_at").asc_nulls_last(), F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.try_divide(F.sum("source_size").over(everything) * F.lit(float(share)) - before, open_weight)
    rows = rows.select("*", F.row_number().over(order).alias("number"), level.alias("level"))
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    target = F.least("cap", F.coalesce(reached * F.col("weight"), F.when(F.col("weight") > 0, F.col("cap")), F.lit(0.0)))
    return rows.select("source", "source_size", "number", target.alias("target"))


def _with_sum_before(rows: DataFrame, value: str, by: list[str], stretch: Column, order: list[str], name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all earlier rows with the same ``by``, as ``name``.

    ``stretch`` rises with ``order``. Only the rows of a stretch are sorted together; sums of
    whole stretches, at most STRETCHES for each ``by``, give what comes before.
    """
    rows = rows.withColumn("stretch", stretch)
    earlier = lambda window: F.coalesce(F.sum("held").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = rows.groupBy(*by, "stretch").agg(F.sum(value).alias("held"))
    whole = whole.select(*by, "stretch", earlier(Window.partitionBy(*by).orderBy("stretch")).alias("start"))
    inside = earlier(Window.partitionBy(*by, "stretch").orderBy(*order))
    rows = rows.withColumn("held", F.col(value)).withColumn(name, inside).join(whole, [*by, "stretch"])
    return rows.withColumn(name, F.col(name) + F.col("start")).drop("stretch", "held", "start")


def schedule(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2, seed: int = 1) -> DataFrame:
    """Every document ``most`` times, with the ``words`` of it that the mix takes each time (or 0).

    Takes doc_id, text and source; the other columns are ignored. Besides ``doc_id``, ``source``, ``size`` (words), ``source_size`` and
    ``target`` there are ``row``, which tells repeated rows apart, ``copy`` from 1, and ``position``, the
    words of the mix before this copy. Equal rows and seeds give an equal mix. Null texts have no
    words, null sources are one source, and null doc_ids are shuffled by their texts.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    sized = scratch.keep(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")), "sizes")
    goals = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    goals = scratch.keep(goals.withColumnRenamed("source", "named"), "targets")
    sending = sized.join(goals, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    stretch = F.shiftright("draw", 64 - STRETCHES.bit_length() + 1)
    sending = _with_sum_before(sending, "size", ["number"], stretch, ["draw", "doc_id", "size"], "begin")

    copies = sending.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(most))))
    copies = copies.withColumn("begin", F.col("begin") + (F.col("copy") - 1) * F.col("source_size"))
    room = F.greatest(F.floor("target") - F.col("begin"), F.lit(0))
    copies = copies.withColumn("words", F.least("size", room))
    finish = F.when(F.col("words") > 0, F.least(F.try_divide(F.col("begin") + F.col("size"), F.col("target")), F.lit(1.0)))
    copies = copies.withColumn("finish", F.coalesce(finish, F.lit(1.0)))
    # Any stretch of virtual time holds about as many words as another of its length.
    sorted_ = _with_sum_before(copies.where("words > 0"), "words", [], F.floor(F.col("finish") * STRETCHES),
                               ["finish", "number", "begin"], "position")
    columns = ["row", "doc_id", "source", "size", "source_size", "target", "copy", "words"]
    unsent = copies.where("words = 0").select(*columns, F.lit(None).cast("long").alias("position"))
    return sorted_.select(*columns, "position").unionAll(unsent)


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2, seed: int = 1) -> DataFrame:
    """The documents of the mix in its order: ``doc_id``, ``source``, ``copy``, ``words`` to take and ``position``.

    ``weights`` has a source and its weight in each row. See :func:`schedule` for the rest.
    """
    sent = schedule(docs, weights, share, most, seed).where("words > 0")
    return sent.select("doc_id", "source", "copy", "words", "position").orderBy("position")


def taken(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2, seed: int = 1) -> DataFrame:
    """For each document, the words that the mix takes of it, repeats included, and where it first comes (or null)."""
    copies = schedule(docs, weights, share, most, seed)
    same = [F.first(c).alias(c) for c in ("doc_id", "source", "size", "source_size", "target")]
    return copies.groupBy("row").agg(
        *same, F.sum("words").alias("taken"), F.min("position").alias("first_position")).drop("row")
