"""Weekly demand by product category, and its forecast from earlier weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weeks whose demand sets a category's level and the trend, and those of a year.
LEVEL_WEEKS = YEAR = 52
# Weeks on either side of the same week a year earlier that show the season.
NEAR = 2


def weekly_demand(orders: DataFrame, order_items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Items ordered per English category (NULL: unknown) and week of purchase, which starts on Monday (UTC).

    ``orders`` has one current row per order; items of other orders are left out. Items are counted by
    product and week before categories are looked up.
    """
    week = F.to_date(F.date_trunc("week", "order_purchase_timestamp")).alias("week_start")
    sold = order_items.select("order_id", "product_id").join(orders.select("order_id", week), "order_id")
    sold = sold.groupBy("product_id", "week_start").agg(F.count("*").alias("items"))
    named = products.select("product_id", "product_category_name").join(translation, "product_category_name")
    return sold.join(named, "product_id", "left").groupBy("product_category_name_english", "week_start").agg(
        F.sum("items").alias("items"))


def forecast_demand(demand: DataFrame, first: dt.date, last: dt.date, weeks: int = 8) -> DataFrame:
    """Demand of each category in the ``weeks`` after ``last``, learned from the weeks ``first`` to ``last``.

    A category keeps its mean of the last year, which follows the trend of all categories together and their
    season, the level of the same weeks a year earlier against that trend. Single categories are too noisy to
    show either. Returns the forecast and the actual items of each category and week.
    """
    week = (F.datediff("week_start", F.lit(last)) / 7).cast("int")
    known = demand.where(F.col("week_start").between(first, last)).withColumn("week", week)
    recent = F.col("week") > -LEVEL_WEEKS
    levels = known.groupBy("product_category_name_english").agg(
        (F.coalesce(F.sum(F.when(recent, F.col("items"))), F.lit(0)) / LEVEL_WEEKS).alias("level"))

    total = F.when(recent, F.col("total"))
    near = F.abs(F.col("week") + YEAR - F.col("ahead")) <= NEAR
    ahead = F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("ahead")
    factors = known.groupBy("week").agg(F.sum("items").alias("total")).select("*", ahead).groupBy("ahead").agg(
        F.count(total).alias("n"), F.sum(F.when(recent, F.col("week"))).alias("x"), F.sum(total).alias("y"),
        F.sum(F.when(recent, F.col("week") * F.col("week"))).alias("xx"), F.sum(total * F.col("week")).alias("xy"),
        F.avg(F.when(near, F.col("total"))).alias("near_total"), F.avg(F.when(near, F.col("week"))).alias("near_week"))
    # The line through the totals by least squares, from sums of whole numbers, so that reruns agree to the last digit.
    slope = F.coalesce(F.try_divide(F.expr("n * xy - x * y"), F.expr("n * xx - x * x")), F.lit(0.0))
    factors = factors.withColumns({"slope": slope, "mean": F.try_divide("y", "n")})
    line = lambda at: F.col("mean") + F.col("slope") * (F.col(at) - F.try_divide("x", "n"))
    trend, season = F.try_divide(line("ahead"), F.col("mean")), F.try_divide("near_total", line("near_week"))
    factor = F.greatest(F.coalesce(trend, F.lit(1.0)) * F.coalesce(season, F.lit(1.0)), F.lit(0.0))
    factors = factors.select("ahead", factor.alias("factor"))

    rows = levels.select("*", ahead).join(factors, "ahead").select(
        "product_category_name_english", F.date_add(F.lit(last), F.col("ahead") * 7).alias("week_start"),
        (F.col("level") * F.col("factor")).alias("forecast_items")).alias("f")
    actual = demand.alias("a")
    same = F.col("f.product_category_name_english").eqNullSafe(F.col("a.product_category_name_english")) & (
        F.col("f.week_start") == F.col("a.week_start"))
    return rows.join(actual, same, "left").select("f.*", F.coalesce("a.items", F.lit(0)).alias("actual_items"))
