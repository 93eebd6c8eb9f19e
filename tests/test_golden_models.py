"""Hand-worked expectations for the models on the golden tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from emporium.plans.models import ModelSet
from tests.golden import golden_tables


@pytest.fixture(scope="module")
def models(spark):
    return ModelSet(golden_tables(spark))


def _by_key(df, key):
    return {row[key]: row.asDict() for row in df.collect()}


def test_fct_orders_measures(models):
    rows = _by_key(models.fct_orders, "order_id")
    assert len(rows) == 4
    o1, o2, o3, o4 = rows["o1"], rows["o2"], rows["o3"], rows["o4"]
    assert (o1["hours_to_approve"], o1["days_to_deliver"], o1["days_delivery_vs_estimate"]) == (0, 6, -1)
    assert o1["total_item_amount"] == Decimal("150.25")
    assert o1["total_freight_amount"] == Decimal("15.50")
    assert o1["total_order_amount"] == Decimal("165.75")
    assert o1["total_payment_amount"] == Decimal("165.75")
    assert o1["avg_review_score"] == 4.5
    assert o1["order_date"] == dt.date(2018, 1, 1)
    # NULL freight drops the line from the gross total only.
    assert (o2["hours_to_approve"], o2["days_to_deliver"], o2["days_delivery_vs_estimate"]) == (25, 12, 0)
    assert o2["total_item_amount"] == Decimal("50.00")
    assert o2["total_freight_amount"] == Decimal("3.00")
    assert o2["total_order_amount"] == Decimal("33.00")
    assert o2["avg_review_score"] is None
    assert (o3["hours_to_approve"], o3["days_to_deliver"], o3["days_delivery_vs_estimate"]) == (23, 16, 5)
    assert o3["total_order_amount"] == Decimal("0.30")
    assert o3["total_payment_amount"] is None
    assert o3["avg_review_score"] == 1.0
    assert o4["hours_to_approve"] is None and o4["total_item_amount"] is None
    assert o4["total_payment_amount"] == Decimal("9.99")
    assert o4["order_date"] == dt.date(2018, 3, 1)


def test_fct_orders_types(models):
    types = dict(models.fct_orders.dtypes)
    assert types["total_order_amount"] == "decimal(38,9)"
    assert types["avg_review_score"] == "double"
    assert types["order_date"] == "date"


def test_dim_customers_history(models):
    rows = _by_key(models.dim_customers, "customer_id")
    assert rows["c1"]["total_orders"] == 2
    assert rows["c1"]["first_order_ts"] == dt.datetime(2018, 1, 1, 23, 30)
    assert rows["c1"]["last_order_ts"] == dt.datetime(2018, 2, 3, 10, 0)
    assert rows["c2"]["total_orders"] == 2
    assert rows["c3"]["total_orders"] is None


def test_dim_products_translation(models):
    rows = _by_key(models.dim_products, "product_id")
    assert [rows[p]["product_category_name_english"] for p in ("p1", "p2", "p3")] == ["books", None, None]
    assert models.dim_products.columns[2] == "product_category_name_english"


def test_dim_dates_calendar(models):
    dates = models.dim_dates
    assert dates.count() == 1461
    assert dates.select("year_month").distinct().count() == 48
    assert dates.where("is_weekend").count() == 418
    first = dates.where("date_day = DATE'2016-01-01'").first()
    assert first["day_of_week_num"] == 6 and first["is_weekend"] is False


def test_item_and_payment_facts(models):
    items = models.fct_order_items
    assert items.count() == 5
    o3 = items.where("order_id = 'o3'").first()
    assert (o3["product_id"], o3["seller_id"]) == ("p9", "s9")
    assert o3["product_category_name"] is None and o3["seller_city"] is None
    sk = {(r["order_id"], r["order_item_id"]): r["order_item_sk"] for r in items.collect()}
    assert sk[("o1", 1)] == "d6deb0c4ae1b1259b4e11dd05bf8d397"
    pays = {(r["order_id"], r["payment_sequential"]): r["payment_sk"] for r in models.fct_payments.collect()}
    assert pays[("o1", 1)] == "8eb7096df9d9fd72b790a6f8b1c230d2"
    assert pays[("o2", 1)] == "f5ead5b171613cf5ed96e38581362259"
    assert models.fct_payments.count() == 4


def test_staging_keeps_repeated_geolocation(models):
    assert models.stg_geolocation.count() == 2


def test_order_history_by_person_key(models):
    from emporium.operators.intermediate import int_customer_orders

    rows = {r["customer_unique_id"]: r for r in
            int_customer_orders(models.int_orders_enriched, key="customer_unique_id").collect()}
    assert rows["u1"]["total_orders"] == 4
    assert rows["u1"]["first_order_ts"] == dt.datetime(2017, 10, 14, 12, 0)
