"""Replaced versions are removed, and columns change together with rows."""

import threading

import pytest
from pyspark.sql import functions as F

from emporium.sources import catalog, cleanup


def load(spark, name, rows, root, **options):
    return catalog.replace_table(spark.range(rows), name, root=root, **options)


def stop_halfway(spark, name, root):
    rows = spark.range(0, 1000, 1, 4).withColumn("id", F.when(F.col("id") < 900, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        catalog.replace_table(rows, name, root=root)


@pytest.mark.parametrize("changing", [True, False])
def test_clean_up_leaves_one_copy(spark, scratch_dir, changing):
    name = f"cleaned_{changing}.numbers"
    for rows in (3, 4, 5):
        load(spark, name, rows, scratch_dir, columns_may_change=changing)
        load(spark, f"{name}_too", rows, scratch_dir, columns_may_change=changing)
    stop_halfway(spark, name, scratch_dir)
    assert len(cleanup.stored_versions(spark, name, scratch_dir)) == 4
    assert len(cleanup.remove_old_versions(spark, name, keep=1, root=scratch_dir)) == 2
    assert len(cleanup.remove_old_versions(spark, name, keep=1, root=scratch_dir)) == 0
    report = cleanup.clean_tables(spark, [name], root=scratch_dir).collect()
    assert [tuple(r) for r in report] == [("numbers", 5, 1)]
    assert cleanup.remove_old_versions(spark, name, root=scratch_dir) == []
    assert len(cleanup.stored_versions(spark, f"{name}_too", scratch_dir)) == 3


def test_versions_of_other_processes_are_named_and_kept(spark, scratch_dir, monkeypatch):
    load(spark, "cleaned_others.numbers", 3, scratch_dir)
    monkeypatch.setattr(catalog, "_written", {})
    load(spark, "cleaned_others.numbers", 4, scratch_dir)
    assert cleanup.remove_old_versions(spark, "cleaned_others.numbers", root=scratch_dir) == []
    assert len(cleanup.unused_versions(spark, "cleaned_others.numbers", scratch_dir)) == 1


def test_merged_tables_keep_every_version_they_read(spark, scratch_dir):
    name = "cleaned_merge.numbers"
    for first in (0, 50, 98):
        rows = spark.range(first, 100).withColumn("seen", F.lit(first))
        catalog.upsert_bucketed(rows, name, ["id"], buckets=8, root=scratch_dir)
    before = sorted(map(tuple, catalog.fresh_table(spark, name).collect()))
    cleanup.remove_old_versions(spark, name, root=scratch_dir)
    assert sorted(map(tuple, catalog.fresh_table(spark, name).collect())) == before


def test_readers_find_the_old_or_the_new_table(spark, scratch_dir):
    name, seen, done = "switched.numbers", set(), threading.Event()
    versions = [spark.range(4).selectExpr("id", "1 as a"), spark.range(9).selectExpr("cast(id as string) b", "2 as `c d`")]
    catalog.replace_table(versions[0], name, root=scratch_dir, columns_may_change=True)

    def read():
        while not done.is_set():
            table = spark.table(name)
            seen.add((tuple(table.columns), table.count()))

    reader = threading.Thread(target=read)
    reader.start()
    for i in range(12):
        catalog.replace_table(versions[(i + 1) % 2], name, root=scratch_dir, columns_may_change=True, comment=f"it's {i}")
    done.set()
    reader.join()
    assert seen == {(("id", "a"), 4), (("b", "c d"), 9)}
    stop_halfway(spark, name, scratch_dir)
    assert spark.table(name).count() == 4 and catalog.table_comment(spark, name) == "it's 11"
    assert catalog.append_table(versions[0], name, root=scratch_dir) == 8
