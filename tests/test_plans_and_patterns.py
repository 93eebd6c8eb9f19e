"""Plan properties of the models and exactness of the skew-safe helpers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium.operators.patterns import previous_in_sequence, top_k_per_group
from emporium.plans.models import ALL_MODELS, ModelSet


@pytest.fixture(scope="module")
def models(spark, sf001):
    return ModelSet.open(spark, sf001)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ALL_MODELS)
def test_models_have_no_python_udf_or_cartesian_product(models, name):
    plan = _plan(models.model(name))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name} plans {banned}"


def test_filters_and_columns_reach_the_scan(models):
    df = models.stg_orders.where(F.col("order_status") == "delivered").select("order_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in plan
    assert "ReadSchema: struct<order_id:string,order_status:string>" in plan


def test_order_fact_reads_only_needed_item_columns(models):
    plan = _plan(models.fct_orders)
    item_scans = [line for line in plan.splitlines() if "raw_order_items" in line and "ReadSchema" in line]
    assert item_scans
    for line in item_scans:
        assert "shipping_limit_date" not in line


def test_top_k_matches_full_window(spark):
    rows = [(g, f"k{i:03d}", (i * 37) % 11) for g in ("hot", "cold") for i in range(200 if g == "hot" else 5)]
    df = spark.createDataFrame(rows, "g string, k string, v long")
    order = [F.col("v").desc(), F.col("k").asc()]
    got = top_k_per_group(df, ["g"], order, 3, "rank", salt_buckets=7)
    full = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 3")
    assert sorted(got.collect()) == sorted(full.select(*got.columns).collect())


def test_previous_in_sequence_matches_lag(spark):
    base = dt.datetime(2018, 1, 1)
    rows = [("p1", f"o{i:03d}", base + dt.timedelta(minutes=37 * i)) for i in range(120)]
    rows += [("p1", "o999", base), ("p2", "x1", base + dt.timedelta(days=40)), ("p2", "x0", base)]
    df = spark.createDataFrame(rows, "p string, o string, t timestamp")
    got = previous_in_sequence(df, "p", "t", "o", bucket_seconds=3600)
    w = Window.partitionBy("p").orderBy("t", "o")
    expected = df.withColumn("previous_o", F.lag("o").over(w)).withColumn("previous_t", F.lag("t").over(w))
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())


def test_broadcast_only_within_bound(spark):
    from emporium.operators.patterns import broadcast_if_bounded

    small = spark.range(5).withColumnRenamed("id", "k")
    big = spark.range(50).withColumnRenamed("id", "k")
    facts = spark.range(1000).select((F.col("id") % 50).alias("k"))
    hinted = facts.join(broadcast_if_bounded(small, 10), "k")
    assert "BroadcastHashJoin" in _plan(hinted) and hinted.count() == 100
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain = facts.join(broadcast_if_bounded(big, 10), "k")
        assert "BroadcastHashJoin" not in _plan(plain) and plain.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_city_spellings_collapse(spark):
    from emporium.operators.reports import city_name_normalization

    # Made-up spellings of two places, with odd case, accents, blanks and apostrophes.
    rows = [
        (1000, -23.5, -46.6, "São Paulo ", "SP"),
        (1000, -23.5, -46.6, "SAO PAULO", "SP"),
        (1000, -23.5, -46.6, "sao  paulo", "SP"),
        (1000, -23.5, -46.6, "sao paulo", "SP"),
        (2000, -22.9, -43.2, "Pau D'Alho", "PE"),
        (2000, -22.9, -43.2, "pau d’alho", "PE"),
        (2000, -22.9, -43.2, "PAU D ALHO", "PE"),
    ]
    df = spark.createDataFrame(rows, "geolocation_zip_code_prefix long, geolocation_lat double, "
                                     "geolocation_lng double, geolocation_city string, geolocation_state string")
    got = {(r[0], r[1]): (r[2], r[3]) for r in city_name_normalization(df).collect()}
    assert got == {(1000, "sao paulo"): (4, 4), (2000, "pau d alho"): (3, 3)}


def _interpolated(values, q):
    values = sorted(values)
    pos = q * (len(values) - 1)
    lo, hi = int(pos // 1), int(-(-pos // 1))
    return values[lo] + (pos - lo) * (values[hi] - values[lo])


def test_exact_quantiles_match_brute_force(spark):
    from emporium.operators.profile import exact_quantiles

    skewed = [7.0] * 300 + [float(i % 97) for i in range(600)]
    columns = {"skewed": skewed, "one": [3.5], "two": [1.0, 4.0], "ties": [2.0, 2.0, 2.0, 9.0]}
    rows = [(name, v) for name, vals in columns.items() for v in vals]
    df = spark.createDataFrame(rows, "column_name string, value double").repartition(5)
    fractions = [0.25, 0.5, 0.75, 0.99]
    got = {r["column_name"]: [r[f"q{i}"] for i in range(4)] for r in exact_quantiles(df, fractions, buckets=8).collect()}
    for name, vals in columns.items():
        assert got[name] == pytest.approx([_interpolated(vals, q) for q in fractions]), name
