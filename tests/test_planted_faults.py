"""Each declared check must catch a fault planted in the golden tables, and only that fault."""

from __future__ import annotations

from decimal import Decimal

import pytest

from emporium.operators import quality
from emporium.plans.models import ModelSet
from tests.golden import ROWS, golden_tables


def _report(spark, changes=None):
    m = ModelSet(golden_tables(spark, changes))
    needed = {c.model for c in quality.DECLARED_CHECKS} | {
        c.parent_model for c in quality.DECLARED_CHECKS if c.parent_model
    }
    report = quality.check_report(quality.DECLARED_CHECKS, {n: m.model(n) for n in needed})
    failing = {
        (r["model"], r["column_name"], r["check_name"]): r["failures"]
        for r in report.collect() if not r["passed"]
    }
    return m, failing


def _replace(table, index, row):
    rows = list(ROWS[table])
    rows[index] = row
    return rows


def test_clean_golden_tables_pass(spark):
    _, failing = _report(spark)
    assert failing == {}


O4 = ROWS["raw_orders"][3]


@pytest.mark.parametrize("changes, expected", [
    ({"raw_customers": ROWS["raw_customers"] + [ROWS["raw_customers"][2]]},
     {("stg_customers", "customer_id", "unique"), ("dim_customers", "customer_id", "unique")}),
    ({"raw_customers": _replace("raw_customers", 2, (None,) + ROWS["raw_customers"][2][1:])},
     {("stg_customers", "customer_id", "not_null"), ("dim_customers", "customer_id", "not_null")}),
    ({"raw_orders": ROWS["raw_orders"] + [O4]},
     {("stg_orders", "order_id", "unique"), ("fct_orders", "order_id", "unique")}),
    ({"raw_orders": _replace("raw_orders", 3, (None,) + O4[1:])},
     {("stg_orders", "order_id", "not_null"), ("fct_orders", "order_id", "not_null")}),
    ({"raw_orders": _replace("raw_orders", 3, (O4[0], "c9") + O4[2:])},
     {("stg_orders", "customer_id", "relationships"), ("fct_orders", "customer_id", "relationships")}),
    ({"raw_orders": _replace("raw_orders", 3, (O4[0], None) + O4[2:])},
     {("stg_orders", "customer_id", "not_null"), ("fct_orders", "customer_id", "not_null")}),
    ({"raw_product_category_translation": ROWS["raw_product_category_translation"] + [("livros", "books")]},
     {("dim_products", "product_id", "unique")}),
    ({"raw_products": _replace("raw_products", 2, (None,) + ROWS["raw_products"][2][1:])},
     {("dim_products", "product_id", "not_null")}),
    ({"raw_sellers": ROWS["raw_sellers"] + [ROWS["raw_sellers"][1]]},
     {("dim_sellers", "seller_id", "unique")}),
    ({"raw_sellers": _replace("raw_sellers", 1, (None,) + ROWS["raw_sellers"][1][1:])},
     {("dim_sellers", "seller_id", "not_null")}),
    ({"raw_order_payments": _replace("raw_order_payments", 3, (None,) + ROWS["raw_order_payments"][3][1:])},
     {("fct_payments", "order_id", "not_null")}),
])
def test_planted_fault_is_caught(spark, changes, expected):
    _, failing = _report(spark, changes)
    assert set(failing) == expected
    assert all(n == 1 for n in failing.values())


def test_not_null_check_lets_parquet_skip_rows(spark, scratch_dir):
    folder = f"{scratch_dir}/numbers"
    spark.createDataFrame([(1, "a"), (None, "b"), (None, "b"), (1, "c")], "id int, text string").write.parquet(folder)
    table = spark.read.parquet(folder)
    for column, failures in (("id", 2), ("text", 0)):
        counted = quality.failure_count(quality.Check("numbers", column, "not_null"), table)
        assert f"PushedFilters: [IsNull({column})]" in counted._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in counted.collect()] == [("numbers", column, "not_null", failures, failures == 0)]


def test_side_effects_of_faults(spark):
    m, _ = _report(spark, {"raw_orders": ROWS["raw_orders"] + [O4]})
    assert m.dim_customers.where("customer_id = 'c2'").first()["total_orders"] == 2
    m, _ = _report(spark, {"raw_orders": _replace("raw_orders", 3, (None,) + O4[1:])})
    assert m.dim_customers.where("customer_id = 'c2'").first()["total_orders"] == 1
    m, _ = _report(spark, {"raw_product_category_translation": ROWS["raw_product_category_translation"] + [("livros", "books")]})
    assert m.fct_orders.where("order_id = 'o1'").first()["total_item_amount"] == Decimal("250.25")
    m, _ = _report(spark, {"raw_sellers": ROWS["raw_sellers"] + [ROWS["raw_sellers"][1]]})
    assert m.fct_orders.where("order_id = 'o2'").first()["total_item_amount"] == Decimal("100.00")


def test_violation_rows(spark):
    m = ModelSet(golden_tables(spark, {"raw_orders": _replace("raw_orders", 3, (O4[0], "c9") + O4[2:])}))
    orphans = quality.check_relationships(m.stg_orders, "customer_id", m.stg_customers, "customer_id")
    assert [r["order_id"] for r in orphans.collect()] == ["o4"]
    assert quality.check_not_null(m.stg_orders, "customer_id").count() == 0
    assert quality.check_unique(m.stg_orders, "order_id").count() == 0
