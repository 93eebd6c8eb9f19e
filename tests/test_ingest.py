"""File loaders: round trips, atomic replace, append, encodings, tolerant folders.

All files are written by the tests themselves; texts and ids are made up.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from emporium.schemas import RAW_SCHEMAS
from emporium.sources import files, records
from emporium.sources.catalog import append_table, replace_table

TRANSLATION = RAW_SCHEMAS["raw_product_category_translation"]


def _write(path: str, text: str, encoding: str = "utf-8") -> str:
    with open(path, "w", encoding=encoding, newline="") as out:
        out.write(text)
    return path


def test_quoted_newline_comma_and_quotes_stay_whole(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "t.csv"),
                  'product_category_name,product_category_name_english\n"a,b","line1\r\nline ""2"""\n"",x\n')
    rows = files.read_csv_declared(spark, path, TRANSLATION).collect()
    assert [tuple(r) for r in rows] == [("a,b", 'line1\r\nline "2"'), ("", "x")]


def test_declared_schema_skips_header(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "t.csv"), "name,english\nlivros,books\n")
    rows = files.read_csv_declared(spark, path, TRANSLATION).collect()
    assert [tuple(r) for r in rows] == [("livros", "books")]


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
@pytest.mark.parametrize("encoding", ["utf-8", "latin-1"])
def test_large_file_is_read_by_many_tasks(spark, scratch_dir, monkeypatch, newline, encoding):
    # Made-up notes: line breaks, commas and doubled quotes within quotes, a quote in plain text, one note over many splits.
    notes = ['"a\r\n""b"", ção\n\n"', 'plain 5" pipe', '"x,y"', '""', "", '"' + 'long, ""\n' * 3000 + '"', '"\n"']
    lines = [f"{i},{notes[i * i % 7]},2018-01-01T10:00:00.000Z" for i in range(3000)]
    path = _write(os.path.join(scratch_dir, "t.csv"), newline.join(["n,note,at", *lines, ""]), encoding)
    charset = {"utf-8": "UTF-8", "latin-1": "ISO-8859-1"}[encoding]
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("note", T.StringType()),
                           T.StructField("at", T.TimestampType())])
    whole = [files.read_csv_inferred(spark, path, encoding=charset), files.read_csv_declared(spark, path, schema, encoding=charset)]
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    monkeypatch.setattr(records, "WHOLE_FILE_BYTES", 1000)
    spark.conf.set(setting, "10000")
    try:
        parts = [files.read_csv_inferred(spark, path, encoding=charset), files.read_csv_declared(spark, path, schema, encoding=charset)]
        for one, many in zip(whole, parts):
            assert many.rdd.getNumPartitions() > 10
            assert many.dtypes == one.dtypes
            assert sorted(many.collect(), key=lambda r: r.n) == sorted(one.collect(), key=lambda r: r.n)
    finally:
        spark.conf.set(setting, before)


def test_malformed_record_of_a_large_file_fails(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(records, "WHOLE_FILE_BYTES", 1)
    path = _write(os.path.join(scratch_dir, "t.csv"), "a,b\n1,2\n3,4,5\n")
    with pytest.raises(Exception):
        files.read_csv_inferred(spark, path).collect()


def test_tolerant_folder_with_large_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(records, "WHOLE_FILE_BYTES", 1)
    _write(os.path.join(scratch_dir, "good.csv"), 'a,b\n1,"x\ny"\n3,4\n')
    _write(os.path.join(scratch_dir, "empty.csv"), "")
    _write(os.path.join(scratch_dir, "bad.csv"), "a,b\n1,2\n3,4,5\n")
    tables, report = files.read_folder_tolerant(spark, scratch_dir)
    rows = {r["file_stem"]: (r["status"], r["row_count"]) for r in report.collect()}
    assert rows == {"good": ("loaded", 2), "empty": ("skipped", None), "bad": ("skipped", None)}
    assert sorted(map(tuple, tables["good"].collect())) == [(1, "x\ny"), (3, "4")]


def test_folder_with_large_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(records, "WHOLE_FILE_BYTES", 1)
    read = []
    monkeypatch.setattr(files, "csv_records", lambda *a: read.append(a[1]) or records.csv_records(*a))
    path = _write(os.path.join(scratch_dir, "raw_product_category_translation.csv"),
                  'product_category_name,product_category_name_english\n"a,\nb",x\nlivros,books\n')
    assert files.ingest_folder(spark, scratch_dir, "ingest_large").first()["row_count"] == 2
    assert [files.file_name(f) for f in read] == [files.file_name(path)]
    rows = spark.table("ingest_large.raw_product_category_translation").collect()
    assert sorted(map(tuple, rows)) == [("a,\nb", "x"), ("livros", "books")]
    _write(path, "product_category_name,product_category_name_english\na,b,c\n")
    with pytest.raises(Exception):
        files.ingest_folder(spark, scratch_dir, "ingest_large")
    assert spark.table("ingest_large.raw_product_category_translation").count() == 2


def test_large_latin1_file_keeps_its_characters(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(records, "WHOLE_FILE_BYTES", 1)
    # A made-up review text with accents and a line break, stored as Latin-1 bytes.
    path = _write(os.path.join(scratch_dir, "l.csv"), 'id,text\nr1," não\r\n""é"" "\n', "latin-1")
    df, encoding = files.read_csv_any_encoding(spark, path)
    assert encoding == "latin1"
    assert [tuple(r) for r in df.collect()] == [("r1", ' não\r\n"é" ')]


def test_table_names_from_files():
    assert files.table_name_for("/x/shop_order_items_export.csv", "shop_", "_export") == "order_items"
    assert files.table_name_for("/x/extra.csv", "shop_", "_export") == "extra"
    assert files.table_name_for("/x/raw_sellers.csv", "shop_", "_export") == "raw_sellers"


def test_folder_ingest_replaces_and_reports(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    _write(os.path.join(folder, "shop_raw_product_category_translation_export.csv"),
           "product_category_name,product_category_name_english\nlivros,books\nflores,flowers\n")
    _write(os.path.join(folder, "extra.csv"), "a,b\n1,x\n2,y\n3,z\n")
    for _ in range(2):
        report = {r["table_name"]: r["row_count"] for r in
                  files.ingest_folder(spark, folder, "ingest_a", "shop_", "_export").collect()}
        assert report == {"raw_product_category_translation": 2, "extra": 3}
    assert spark.table("ingest_a.raw_product_category_translation").count() == 2
    assert spark.table("ingest_a.extra").dtypes == [("a", "int"), ("b", "string")]


def test_malformed_file_keeps_previous_tables(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    good = _write(os.path.join(folder, "extra.csv"), "a,b\n1,x\n")
    files.ingest_folder(spark, folder, "ingest_b")
    _write(good, "a,b\n1,x\n2,y\n")
    _write(os.path.join(folder, "broken.csv"), "a,b\n1,2\n3,4,5\n")
    with pytest.raises(Exception):
        files.ingest_folder(spark, folder, "ingest_b")
    assert spark.table("ingest_b.extra").count() == 1


def test_two_files_for_one_table_fail(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    _write(os.path.join(folder, "shop_extra_export.csv"), "a\n1\n")
    _write(os.path.join(folder, "extra.csv"), "a\n2\n")
    with pytest.raises(ValueError):
        files.ingest_folder(spark, folder, "ingest_c", "shop_", "_export")


def test_append_doubles_and_replace_is_idempotent(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "o.csv"), "id,ts\no1,2018-01-01T10:00:00.000Z\no2,\n")
    df = files.read_csv_inferred(spark, path)
    assert dict(df.dtypes)["ts"] == "timestamp"
    assert append_table(df, "ingest_d.orders") == 2
    assert append_table(df, "ingest_d.orders") == 4
    replace_table(df, "ingest_d.copy")
    assert replace_table(df, "ingest_d.copy").count() == 2


def test_latin1_file_falls_back_without_replacement(spark, scratch_dir):
    # A made-up review text with accents and a line break, stored as Latin-1 bytes.
    text = 'r1,"não gostei\r\n da entrega ""rápida"" "\n'
    path = _write(os.path.join(scratch_dir, "l.csv"), "review_id,review_comment_message\n" + text, "latin-1")
    schema = T.StructType([T.StructField("review_id", T.StringType()),
                           T.StructField("review_comment_message", T.StringType())])
    df, encoding = files.read_csv_any_encoding(spark, path, schema)
    assert encoding == "latin1"
    assert df.first()["review_comment_message"] == 'não gostei\r\n da entrega "rápida" '
    utf8 = _write(os.path.join(scratch_dir, "u.csv"), "review_id,review_comment_message\n" + text)
    assert files.read_csv_any_encoding(spark, utf8, schema)[1] == "utf-8"


def test_missing_or_empty_file_gives_nothing(spark, scratch_dir):
    assert files.read_csv_any_encoding(spark, os.path.join(scratch_dir, "none.csv")) == (None, None)
    empty = _write(os.path.join(scratch_dir, "empty.csv"), "")
    assert files.read_csv_any_encoding(spark, empty) == (None, None)


def test_tolerant_folder(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "t")
    os.makedirs(folder)
    _write(os.path.join(folder, "good.csv"), "a,b\n1,2\n3,4\n")
    _write(os.path.join(folder, "empty.csv"), "")
    _write(os.path.join(folder, "bad.csv"), "a,b\n1,2\n3,4,5\n")
    tables, report = files.read_folder_tolerant(spark, folder)
    rows = {r["file_stem"]: (r["status"], r["row_count"]) for r in report.collect()}
    assert rows == {"good": ("loaded", 2), "empty": ("skipped", None), "bad": ("skipped", None)}
    assert set(tables) == {"good"}
    empty_folder = os.path.join(scratch_dir, "none")
    os.makedirs(empty_folder)
    assert files.read_folder_tolerant(spark, empty_folder)[1].count() == 0


def test_same_rows_in_three_formats(spark, scratch_dir):
    df = spark.createDataFrame([("o1", 1, 10.5), ("o2", 2, None)], "order_id string, n long, v double")
    df.write.option("header", True).csv(os.path.join(scratch_dir, "csv"))
    df.write.json(os.path.join(scratch_dir, "json"))
    df.write.parquet(os.path.join(scratch_dir, "parquet"))
    seen = set()
    for fmt in ("csv", "json", "parquet"):
        table, written = files.load_uri(spark, os.path.join(scratch_dir, fmt), fmt, f"ingest_e.t_{fmt}")
        assert written == 2
        seen.add(tuple(sorted((r["order_id"], r["v"]) for r in table.collect())))
    assert len(seen) == 1
    with pytest.raises(Exception):
        files.load_uri(spark, os.path.join(scratch_dir, "missing"), "csv", "ingest_e.none")


def test_source_scan_and_row_counts(spark, sf001):
    from emporium.plans.warehouse import register_raw_tables
    from emporium.sources.catalog import scan_source, table_row_counts

    register_raw_tables(spark, sf001, "audit_src")
    orders = scan_source(spark, "audit_src", "raw_orders")
    counts = {r["table_name"]: r["row_count"] for r in
              table_row_counts(spark, ["audit_src.raw_orders", "audit_src.raw_sellers"]).collect()}
    assert counts["audit_src.raw_orders"] == orders.count()
    assert counts["audit_src.raw_sellers"] == spark.read.parquet(f"{sf001}/raw_sellers.parquet").count()
