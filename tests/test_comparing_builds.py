"""Differences of two tables with repeated rows equal those of multisets."""

import random
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from emporium.plans import builds
from emporium.sources.catalog import replace_table

SCHEMA = "change_no int, name string, price decimal(9,2), score double"


def tables():
    chance = random.Random(4)
    values = [(chance.choice([1, None]), chance.choice(["a", "A", " a", "", None]), None, chance.choice([0.5, None, float("nan")]))
              for _ in range(12)]
    return [chance.choices(values, k=k) for k in (300, 200)]


def multiset(rows):
    return Counter(str(tuple(r)) for r in rows)


@pytest.mark.parametrize("repeats", [7, 10_000])
def test_changes_equal_those_of_multisets(spark, scratch_dir, monkeypatch, repeats):
    monkeypatch.setattr(builds, "REPEATS", repeats)
    before, after = tables()
    old, new = (spark.createDataFrame(rows, SCHEMA) for rows in (before, after))
    counts = builds.compare_tables(old, new, "compared.changes", root=scratch_dir)
    before, after = multiset(before), multiset(after)
    assert counts == {"rows_before": 300, "rows_after": 200, "rows_unchanged": (before & after).total(),
                      "rows_removed": (before - after).total(), "rows_added": (after - before).total()}
    found = spark.table("compared.changes").collect()
    assert multiset(r[1:] for r in found if r.change == "removed") == before - after
    assert multiset(r[1:] for r in found if r.change == "added") == after - before


def test_equal_and_empty_tables(spark, scratch_dir):
    rows = spark.createDataFrame(tables()[0], SCHEMA)
    same = builds.compare_tables(rows, rows.repartition(5), "compared.same", root=scratch_dir)
    assert (same["rows_unchanged"], same["rows_removed"], same["rows_added"]) == (300, 0, 0)
    assert spark.table("compared.same").count() == 0
    assert builds.compare_tables(rows.limit(0), rows, "compared.same", root=scratch_dir)["rows_added"] == 300
    assert set(builds.compare_tables(rows.limit(0), rows.limit(0), "compared.same", root=scratch_dir).values()) == {0}
    with pytest.raises(ValueError, match="different columns"):
        builds.compare_tables(rows, rows.drop("name"), "compared.same", root=scratch_dir)


def test_hexadecimal_ids_take_little_more_than_half_their_length(spark):
    ids = spark.range(0, 20000, numPartitions=1).select(F.md5(F.col("id").cast("string")).alias("id"))
    files = replace_table(ids, f"compressed_{uuid.uuid4().hex[:8]}.ids").inputFiles()
    assert spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] < 20000 * 32 * 0.7
