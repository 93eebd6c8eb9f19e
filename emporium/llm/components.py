"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Columns ``id`` and ``component`` for every id in ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest id reachable over links. Each round hooks
    every id to its smallest neighbour, follows those hooks to their ends and
    contracts the graph to the ends, which at least halves it. Ids without a
    link to another id, and links with a null end, are left out.
    """
    result_scratch, scratch = scratch, Scratch(scratch.spark, "components")
    edges = scratch.keep(links.select("a", "b").where("a <> b").distinct(), "links")
    result = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        hooks = both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("id"), F.least("a", "b").alias("root"))
        hooks = scratch.keep(hooks, "hooks")
        while True:
            above = hooks.select(F.col("id").alias("root"), F.col("root").alias("above"))
            jumped = scratch.keep(
                hooks.join(above, "root").select("id", F.col("above").alias("root"),
                                                 (F.col("above") != F.col("root")).alias("moved")),
                "hooks")
            moved = not jumped.where("moved").isEmpty()
            scratch.drop(hooks)
            hooks = jumped
            if not moved:
                break
        ends = hooks.select("id", "root")
        shorter = scratch.keep(
            edges.join(ends.toDF("a", "root_a"), "a").join(ends.toDF("b", "root_b"), "b")
            .where("root_a <> root_b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
            .distinct(), "links")
        scratch.drop(edges)
        edges = shorter
        if result is None:
            result = ends
        else:
            joined = result.join(ends.toDF("root", "above"), "root", "left").select(
                "id", F.coalesce("above", "root").alias("root"))
            result = scratch.keep(joined, "roots")
    if result is None:
        result = edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
    found = result_scratch.keep(result.select("id", F.col("root").alias("component")), "components")
    scratch.clear()
    return found
