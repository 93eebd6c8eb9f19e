"""Demand forecasts beat repeating the last week, and never see later weeks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporium.operators import forecast
from emporium.plans import learning

LAST = dt.date(2018, 7, 30)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_error_against_the_last_week(spark, data_root, folder):
    demand = learning.demand_by_week(spark, f"{data_root}/{folder}").cache()
    last = {r["product_category_name_english"]: r["items"] for r in demand.where(F.col("week_start") == LAST).collect()}
    rows = learning.category_demand_forecast(spark, f"{data_root}/{folder}").collect()
    error = sum(abs(r.forecast_items - r.actual_items) for r in rows)
    repeated = sum(abs(last.get(r.product_category_name_english, 0) - r.actual_items) for r in rows)
    assert error <= 0.95 * repeated
    assert len({(r.product_category_name_english, r.week_start) for r in rows}) == len(rows)
    assert {r.week_start for r in rows} == {LAST + dt.timedelta(7 * k) for k in range(1, 9)}


def test_later_demand_changes_no_forecast(spark):
    weeks = [(c, LAST - dt.timedelta(7 * k), 20 + (k % 3) + 5 * (c == "b")) for k in range(90) for c in ("a", "b", None)]
    schema = "product_category_name_english string, week_start date, items long"

    def run(later):
        found = forecast.forecast_demand(spark.createDataFrame(weeks + later, schema), dt.date(2016, 10, 3), LAST).collect()
        return {(r[0], r[1]): (r.forecast_items, r.actual_items) for r in found}

    before = run([])
    after = run([("a", LAST + dt.timedelta(7), 10_000), ("new", LAST + dt.timedelta(14), 3), (None, LAST + dt.timedelta(7), 4)])
    assert {k: v[0] for k, v in before.items()} == {k: v[0] for k, v in after.items()} and len(before) == 24
    assert after[None, LAST + dt.timedelta(7)][1] == 4 and after["a", LAST + dt.timedelta(7)][1] == 10_000
    assert all(v[0] == pytest.approx(21 + 5 * (k[0] == "b"), rel=0.1) for k, v in before.items())


def test_without_demand_there_is_no_forecast(spark):
    empty = spark.createDataFrame([], "product_category_name_english string, week_start date, items long")
    assert forecast.forecast_demand(empty, dt.date(2016, 10, 3), LAST).count() == 0
