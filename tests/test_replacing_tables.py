"""Files with unusual names load, tables are switched in place, and newer amounts win."""

import os

import pytest

from emporium.operators.versions import keep_higher_version, status_history
from emporium.sources import catalog, files


def write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write(text)


def test_folder_and_file_names_with_blanks_and_accents(spark, scratch_dir):
    folder = f"{scratch_dir}/März in 100%"
    write(folder, "two words.csv", "a,b\n1,x\n2,y\n")
    report = files.ingest_folder(spark, folder, "blanks", root=f"{scratch_dir}/tables")
    assert [tuple(r) for r in report.collect()] == [("two_words", 2)]
    assert spark.table("blanks.two_words").count() == 2


def test_missing_and_empty_folders_are_errors(spark, scratch_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        files.ingest_folder(spark, f"{scratch_dir}/none", "blanks")
    with pytest.raises(FileNotFoundError):
        files.ingest_folder(spark, scratch_dir, "blanks")
    assert files.read_folder_tolerant(spark, scratch_dir)[1].count() == 0


def test_a_replaced_table_is_never_dropped(spark, scratch_dir, monkeypatch):
    first, second = spark.range(3), spark.range(5)
    catalog.replace_table(first, "blanks.switched", root=scratch_dir, comment="it's one")
    monkeypatch.setattr(spark.catalog, "createTable", None)
    assert catalog.replace_table(second, "blanks.switched", root=scratch_dir, comment="it's two").count() == 5
    assert spark.catalog.getTable("blanks.switched").description == "it's two"


def test_columns_are_appended_by_name(spark, scratch_dir):
    catalog.append_table(spark.createDataFrame([(1, 2)], "a int, b int"), "blanks.named", root=scratch_dir)
    catalog.append_table(spark.createDataFrame([(4, 3)], "b int, a int"), "blanks.named", root=scratch_dir)
    assert sorted(map(tuple, spark.table("blanks.named").collect())) == [(1, 2), (3, 4)]


def test_a_lowered_amount_replaces_the_stored_one(spark):
    schema = "order_id string, amount int, _rank int"
    stored = spark.createDataFrame([("a", 165, 1), ("b", 1, 2)], schema)
    incoming = spark.createDataFrame([("a", 100, 1), ("b", 5, 1)], schema)
    assert sorted(map(tuple, keep_higher_version(stored, incoming).collect())) == [("a", 100, 1), ("b", 1, 2)]


def test_created_and_canceled_at_once_ends_canceled(spark):
    seen = spark.createDataFrame([("a", "created", 1), ("a", "canceled", 1)], "order_id string, order_status string, t int")
    periods = status_history(seen.selectExpr("order_id", "order_status", "timestamp_seconds(t) observed_at")).collect()
    assert [(p.order_status, p.is_current, p.version) for p in periods] == [("canceled", True, 1)]
