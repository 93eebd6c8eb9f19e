"""Order version merges, status history, and streaming jobs stopped and restarted."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from emporium.operators import versions
from emporium.operators.orders import latest_versions
from emporium.plans.versions import merge_order_batches, order_children
from emporium.schemas import RAW_SCHEMAS
from emporium.sources.catalog import BUCKET_COLUMN, upsert_bucketed
from emporium.sources.raw import RawTables
from emporium.streaming import jobs as streams
from tests.golden import ROWS, golden_tables


def _ts(text):
    return dt.datetime.fromisoformat(text)


SHIPPED_O1 = ("o1", "c1", "shipped", _ts("2018-01-01 23:30:00"), _ts("2018-01-02 00:10:00"),
              _ts("2018-01-03 09:00:00"), None, _ts("2018-01-10 00:00:00"))


def test_latest_version_prefers_more_milestones(spark):
    rows = ROWS["raw_orders"] + [SHIPPED_O1, ROWS["raw_orders"][0]]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["raw_orders"])
    latest = {r["order_id"]: r["order_status"] for r in latest_versions(df).collect()}
    assert latest == {"o1": "delivered", "o2": "delivered", "o3": "delivered", "o4": "canceled"}


def test_merge_is_order_independent_and_idempotent(spark):
    raw = golden_tables(spark, {"raw_orders": ROWS["raw_orders"] + [SHIPPED_O1]})
    children = order_children(raw)
    full = raw.orders
    shipped_only = full.where("order_status = 'shipped'")
    a = merge_order_batches(spark, [full, shipped_only], "merge_t.a", children)
    b = merge_order_batches(spark, [shipped_only, full, full], "merge_t.b", children)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == 4
    o1 = a.where("order_id = 'o1'").first()
    assert o1["order_status"] == "delivered" and o1["days_to_deliver"] == 6


def test_listed_batches_read_children_once_with_the_same_result(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            reads.add(1)
            yield row

    # Repeated orders and child rows, NULL order ids, and an order without child rows.
    changes = {name: ROWS[name] * 2 for name in ("raw_order_items", "raw_order_payments", "raw_order_reviews")}
    changes["raw_order_payments"] += [(None, *ROWS["raw_order_payments"][0][1:])]
    changes["raw_orders"] = ROWS["raw_orders"] + [SHIPPED_O1, (None, *SHIPPED_O1[1:]), ("o9", *SHIPPED_O1[1:])]
    raw = golden_tables(spark, changes)
    children, payments = order_children(raw), raw.order_payments
    children.payments = spark.createDataFrame(payments.rdd.mapPartitions(counted), payments.schema)
    batches = [raw.orders.where("order_status = 'shipped'"), raw.orders, raw.orders]
    listed = sorted(map(str, merge_order_batches(spark, batches, "merge_t.listed", children).collect()))
    assert reads.value == payments.count()
    one_by_one = merge_order_batches(spark, iter(batches), "merge_t.one_by_one", children)
    assert listed == sorted(map(str, one_by_one.collect())) and len(listed) == 5


def test_batches_made_one_by_one_follow_changed_children(spark):
    raw = golden_tables(spark)
    children = order_children(raw)

    def batches():
        yield raw.orders
        children.payments = raw.order_payments.where("false")
        yield raw.orders

    merged = merge_order_batches(spark, batches(), "merge_t.changed", children)
    assert merged.where("total_payment_amount is not null").count() == 0


def test_status_history_periods(spark):
    extract = spark.createDataFrame(ROWS["raw_orders"] + [SHIPPED_O1], RAW_SCHEMAS["raw_orders"])
    history = versions.status_history(versions.merge_status_history(None, extract))
    o1 = [r.asDict() for r in history.where("order_id = 'o1'").orderBy("version").collect()]
    assert [r["order_status"] for r in o1] == ["shipped", "delivered"]
    assert o1[0]["valid_to"] == o1[1]["valid_from"] == _ts("2018-01-08 12:00:00")
    assert [r["is_current"] for r in o1] == [False, True]
    again = versions.merge_status_history(versions.merge_status_history(None, extract), extract)
    assert versions.status_history(again).count() == history.count()


def _land(spark, df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, "staging", name))
    src = os.path.join(folder, "staging", name)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.replace(os.path.join(src, f), os.path.join(folder, "landing", f"{name}-{f}"))


def test_order_stream_restart_matches_batch_merge(spark, scratch_dir):
    raw = golden_tables(spark, {"raw_orders": ROWS["raw_orders"] + [SHIPPED_O1]})
    os.makedirs(os.path.join(scratch_dir, "landing"))
    ck = os.path.join(scratch_dir, "ck")
    children = order_children(raw)
    _land(spark, raw.orders.where("order_status = 'delivered'"), scratch_dir, "a")
    streams.stream_orders_into_fact(spark, os.path.join(scratch_dir, "landing"), "stream_t.orders", ck, children)
    _land(spark, raw.orders.where("order_status <> 'delivered'"), scratch_dir, "b")
    _land(spark, raw.orders, scratch_dir, "c")
    out = streams.stream_orders_into_fact(spark, os.path.join(scratch_dir, "landing"), "stream_t.orders", ck, children)
    expected = merge_order_batches(spark, [raw.orders], "stream_t.expected", children)
    assert sorted(out.select(*expected.columns).collect()) == sorted(expected.collect())


def test_hourly_counts_accept_late_rows(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "landing"))
    ck, landing = os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "landing")
    schema = RAW_SCHEMAS["raw_orders"]
    # Made-up orders: two in June, then one from January arriving months late.
    new = spark.createDataFrame([("n1", "c1", "created", _ts("2018-06-01 10:05:00"), None, None, None, _ts("2018-06-20 00:00:00"))], schema)
    late = spark.createDataFrame([
        ("l1", "c1", "created", _ts("2018-01-01 10:59:59"), None, None, None, _ts("2018-01-20 00:00:00")),
        ("l1", "c1", "approved", _ts("2018-01-01 10:59:59"), _ts("2018-01-01 12:00:00"), None, None, _ts("2018-01-20 00:00:00")),
        ("n2", "c2", "created", _ts("2018-06-01 10:55:00"), None, None, None, _ts("2018-06-20 00:00:00")),
    ], schema)
    _land(spark, new, scratch_dir, "a")
    streams.stream_hourly_order_counts(spark, landing, "stream_t.hourly", ck)
    _land(spark, late, scratch_dir, "b")
    _land(spark, new, scratch_dir, "c")
    out = {r["window_start"]: r["orders"] for r in
           streams.stream_hourly_order_counts(spark, landing, "stream_t.hourly", ck).collect()}
    assert out == {_ts("2018-06-01 10:00:00"): 2, _ts("2018-01-01 10:00:00"): 1}


def test_alerts_once_with_lowest_score(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "landing"))
    ck, landing = os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "landing")
    schema = RAW_SCHEMAS["raw_order_reviews"]
    # Made-up reviews: a low score re-sent with a lower score and an earlier date.
    first = spark.createDataFrame([
        ("r1", "o1", 2, None, "ruim", _ts("2018-01-09 00:00:00"), None),
        ("r2", "o2", 5, None, "ok", _ts("2018-01-09 00:00:00"), None),
        ("r3", "o3", None, None, None, _ts("2018-01-09 00:00:00"), None),
    ], schema)
    second = spark.createDataFrame([
        ("r1", "o1", 1, None, "ruim", _ts("2018-01-10 00:00:00"), None),
        ("r1", "o1", 2, None, "ruim", _ts("2018-01-08 00:00:00"), None),
    ], schema)
    _land(spark, first, scratch_dir, "a")
    streams.stream_low_score_alerts(spark, landing, "stream_t.alerts", ck)
    _land(spark, second, scratch_dir, "b")
    _land(spark, first, scratch_dir, "c")
    rows = [tuple(r) for r in streams.stream_low_score_alerts(spark, landing, "stream_t.alerts", ck).collect()]
    assert rows == [("r1", "o1", 1, _ts("2018-01-08 00:00:00"))]


def test_upsert_writes_one_file_per_bucket_and_reads_its_rows_once(spark):
    table, reads = f"upserts_{uuid.uuid4().hex[:8]}.numbers", spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            reads.add(1)
            yield row

    for value in (1, 2):
        rows = spark.sparkContext.parallelize([(i, value) for i in range(500)] + [(None, value)], 4).mapPartitions(counted)
        batch = spark.createDataFrame(rows, "id long, value int").persist()
        out = upsert_bucketed(batch, table, ["id"])
        batch.unpersist()
    assert reads.value == 2 * 501
    assert len(out.inputFiles()) == len({f.split("merge_bucket=")[1].split("/")[0] for f in out.inputFiles()})
    assert sorted(map(tuple, out.where("id is not null").select("id", "value").collect())) == [(i, 2) for i in range(500)]
    assert out.where("id is null").count() == 2


def test_merged_rows_are_gathered_by_bucket(spark):
    rows = spark.range(2000).select(F.col("id").cast("string").alias("order_id"), F.lit(1).alias("_rank"),
                                    (F.col("id") % 7).cast("int").alias(BUCKET_COLUMN), F.lit("old").alias("status"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        merged = versions.keep_higher_version(rows, rows.where("_rank = 1 and order_id < 1000").withColumn("status", F.lit("new")))
        places = merged.select(BUCKET_COLUMN, F.spark_partition_id().alias("place")).distinct().count()
    finally:
        spark.conf.set(setting, before)
    assert places == 7
    assert {r[0]: r[1] for r in merged.groupBy("status").count().collect()} == {"old": 1000, "new": 1000}


def test_rows_to_merge_shuffle_the_batch_once(spark):
    raw = golden_tables(spark, {})
    plan = versions.incoming_versions(raw.orders, order_children(raw))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("max(struct(filled") == 1


def test_csv_landing_exactly_once(spark, scratch_dir, sf001):
    items = RawTables.open(spark, sf001).order_items
    landing, sink, ck = (os.path.join(scratch_dir, p) for p in ("landing", "table", "ck"))
    os.makedirs(landing)
    schema = RAW_SCHEMAS["raw_order_items"]
    parts = [items.where(F.pmod(F.xxhash64("order_id", "order_item_id"), F.lit(3)) == i) for i in range(3)]
    for i, part in enumerate(parts):
        folder = os.path.join(scratch_dir, f"csv{i}")
        part.coalesce(1).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                                       ignoreTrailingWhiteSpace=False).csv(folder)
        for f in os.listdir(folder):
            if f.endswith(".csv"):
                os.replace(os.path.join(folder, f), os.path.join(landing, f"items-{i}.csv"))
        streams.land_csv_files(spark, landing, sink, ck, schema)
    out = streams.land_csv_files(spark, landing, sink, ck, schema)
    assert out.count() == items.count()
    assert out.exceptAll(items).count() == 0 and items.exceptAll(out).count() == 0


def test_status_history_kept_across_extracts(spark):
    from emporium.plans.versions import update_status_history

    first = spark.createDataFrame([SHIPPED_O1] + ROWS["raw_orders"][1:], RAW_SCHEMAS["raw_orders"])
    second = spark.createDataFrame(ROWS["raw_orders"], RAW_SCHEMAS["raw_orders"])
    update_status_history(spark, first, "history_t.orders")
    after_two = update_status_history(spark, second, "history_t.orders")
    again = update_status_history(spark, second, "history_t.orders")
    both = versions.status_history(versions.status_observations(first.unionByName(second)))
    assert sorted(after_two.collect()) == sorted(both.collect()) == sorted(again.collect())
    o1 = [r["order_status"] for r in after_two.where("order_id = 'o1'").orderBy("version").collect()]
    assert o1 == ["shipped", "delivered"]
