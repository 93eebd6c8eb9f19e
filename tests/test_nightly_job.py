"""The nightly job over CSV files written from the golden tables."""

from __future__ import annotations

import os

from emporium.plans.models import ALL_MODELS
from emporium.plans.warehouse import Warehouse, build_models, reload_tables, run_elt
from emporium.sources import records
from tests.golden import ROWS, golden_tables


def _write_csv_folder(spark, tables, folder):
    os.makedirs(folder)
    for name in ROWS:
        parts = os.path.join(folder, f".{name}")
        tables.table(name).coalesce(1).write.options(
            header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        ).csv(parts)
        part = [p for p in os.listdir(parts) if p.endswith(".csv")][0]
        os.replace(os.path.join(parts, part), os.path.join(folder, f"shop_{name}_export.csv"))


def _report(df):
    return {r["step"]: (r["status"], r["items"]) for r in df.collect()}


def test_clean_run_and_rerun_give_the_same_tables(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "csv")
    _write_csv_folder(spark, golden_tables(spark), folder)
    first = _report(run_elt(spark, folder, "nightly_a", "shop_", "_export"))
    assert first == {"ingest": ("succeeded", 9), "build": ("succeeded", 20), "test": ("succeeded", 0)}
    orders_once = sorted(spark.table("nightly_a_marts.fct_orders").collect())
    second = _report(run_elt(spark, folder, "nightly_a", "shop_", "_export"))
    assert second == first
    assert sorted(spark.table("nightly_a_marts.fct_orders").collect()) == orders_once
    assert spark.table("nightly_a.raw_orders").count() == len(ROWS["raw_orders"])


def test_large_files_give_the_same_tables(spark, scratch_dir, monkeypatch):
    folder = os.path.join(scratch_dir, "csv")
    _write_csv_folder(spark, golden_tables(spark), folder)
    whole = _report(run_elt(spark, folder, "nightly_d", "shop_", "_export"))
    monkeypatch.setattr(records, "WHOLE_FILE_BYTES", 1)
    assert _report(run_elt(spark, folder, "nightly_e", "shop_", "_export")) == whole
    for table in ("fct_orders", "fct_order_items", "dim_customers", "dim_products"):
        one, other = (spark.table(f"nightly_{run}_marts.{table}").collect() for run in "de")
        assert sorted(map(str, one)) == sorted(map(str, other))


def test_failed_check_fails_the_test_step_and_keeps_marts(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "csv")
    tables = golden_tables(spark, {"raw_customers": ROWS["raw_customers"] + [ROWS["raw_customers"][2]]})
    _write_csv_folder(spark, tables, folder)
    report = _report(run_elt(spark, folder, "nightly_b", "shop_", "_export"))
    assert report["build"] == ("succeeded", 20)
    assert report["test"] == ("failed", 2)
    assert spark.table("nightly_b_marts.fct_orders").count() == 4
    results = spark.table("nightly_b_marts.data_test_results").where("NOT passed").count()
    assert results == 2


def test_bad_file_stops_later_steps(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "csv")
    _write_csv_folder(spark, golden_tables(spark), folder)
    with open(os.path.join(folder, "shop_raw_sellers_export.csv"), "a", encoding="utf-8") as bad:
        bad.write("s3,1,x,SP,extra\n")
    report = _report(run_elt(spark, folder, "nightly_c", "shop_", "_export", retries=0))
    assert report == {"ingest": ("failed", None), "build": ("not_run", None), "test": ("not_run", None)}


def test_build_counts_every_model_and_enriches_rows_once(spark, monkeypatch):
    # Repeated rows and NULL keys, which joins may multiply or drop.
    again = {name: rows + [rows[0], (None, *rows[0][1:])] for name, rows in ROWS.items()}
    tables = golden_tables(spark, again)
    reload_tables({name: tables.table(name) for name in ROWS}, "counted")
    read, table = [], Warehouse.table

    def recorded(warehouse, name):
        read.append(name)
        return table(warehouse, name)

    monkeypatch.setattr(Warehouse, "table", recorded)
    report = {r["model_name"]: r["row_count"] for r in build_models(spark, "counted").collect()}
    assert read.count("int_orders_enriched") == read.count("int_order_items_enriched") == 1
    assert report == {name: table(Warehouse(spark, "counted"), name).count() for name in ALL_MODELS}
    assert report["int_orders_enriched"] > len(again["raw_orders"])
