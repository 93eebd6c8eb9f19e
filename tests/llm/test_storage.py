"""Disk that intermediate tables leave behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from emporium.llm.storage import Scratch


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_a_kept_table_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("key")).count()
    dealt = counts.repartition(4, "key")
    kept = Scratch(spark, "storage-test").keep(dealt, "counts")
    for _ in range(50):
        left = _shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert kept.count() == dealt.count() == 100
