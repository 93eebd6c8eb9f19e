"""Invariants: partition independence, conserved money, row counts of marts."""

from __future__ import annotations

from pyspark.sql import functions as F

from emporium.plans.models import ModelSet
from emporium.schemas import RAW_TABLES
from emporium.sources.raw import FrameTables, RawTables


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = RawTables.open(spark, sf001)
    shuffled = FrameTables(spark, "", frames={n: raw.table(n).repartition(7) for n in RAW_TABLES})
    plain, other = ModelSet(raw), ModelSet(shuffled)
    for name in ("fct_orders", "dim_customers", "int_customer_orders"):
        a, b = plain.model(name), other.model(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_money_is_conserved(spark, sf001):
    m = ModelSet.open(spark, sf001)
    raw_price = m.raw.order_items.agg(F.sum("price")).first()[0]
    assert m.fct_order_items.agg(F.sum("price_amount")).first()[0] == raw_price
    known = m.raw.order_items.join(m.raw.orders.select("order_id").distinct(), "order_id", "left_semi")
    per_order = m.fct_orders.select("order_id", "total_item_amount").distinct()
    assert per_order.agg(F.sum("total_item_amount")).first()[0] == known.agg(F.sum("price")).first()[0]
    paid = m.raw.order_payments.join(m.raw.orders.select("order_id").distinct(), "order_id", "left_semi")
    per_order_paid = m.fct_orders.select("order_id", "total_payment_amount").distinct()
    assert per_order_paid.agg(F.sum("total_payment_amount")).first()[0] == paid.agg(F.sum("payment_value")).first()[0]


def test_marts_keep_their_driving_rows(spark, sf001):
    m = ModelSet.open(spark, sf001)
    assert m.dim_customers.count() == m.raw.customers.count()
    assert m.dim_products.count() == m.raw.products.count()
    assert m.fct_order_items.count() == m.raw.order_items.count()
    assert m.fct_payments.count() == m.raw.order_payments.count()
    assert m.stg_order_reviews.count() == m.raw.order_reviews.count()
