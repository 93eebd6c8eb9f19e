"""Payouts to sellers, and what was known about a seller at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import whole_days
from emporium.operators.patterns import sums_before

# Whole numbers in decimals: amounts of up to ten trillion in cents and in units of 1e-9.
CENTS, UNITS = "decimal(15,0)", "decimal(22,0)"


def allocate_payments(order_items: DataFrame, order_payments: DataFrame) -> DataFrame:
    """What was paid for each order, split among its sellers to the cent by the amounts of their items.

    Exact parts are rounded down to whole cents, and the cents left over go one each to the
    sellers who lost most by that, of equals to the first seller_id. Sellers share equally where an order's items
    amount to 0 or one seller's to less. Missing prices and freight count as 0, and orders without
    payments have 0 to share.
    """
    amount = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    sellers = order_items.groupBy("order_id", "seller_id").agg(F.sum(amount).cast("decimal(38,9)").alias("items_amount"))
    paid = order_payments.groupBy("order_id").agg(F.round(F.sum("payment_value"), 2).alias("paid"))
    cents = (F.coalesce("paid", F.lit(0)).cast("decimal(15,2)") * 100).cast(CENTS)
    order = Window.partitionBy("order_id")
    shares = sellers.join(paid, "order_id", "left").select("order_id", "seller_id", "items_amount", cents.alias("cents"))
    equally = (F.sum("items_amount").over(order) == 0) | (F.min("items_amount").over(order) < 0)
    units = (F.col("items_amount").cast("decimal(22,9)") * F.lit(10**9)).cast(UNITS)
    shares = shares.withColumn("weight", F.when(equally, F.lit(1).cast(UNITS)).otherwise(units))
    shares = shares.withColumn("weights", F.sum("weight").over(order).cast(UNITS))
    product = F.col("cents") * F.col("weight")
    shares = shares.withColumn("cut", F.pmod(product, F.col("weights")))
    shares = shares.withColumn("part", F.expr("(cents * weight - cut) div weights"))
    left = F.col("cents") - F.sum("part").over(order)
    extra = F.row_number().over(order.orderBy(F.desc("cut"), "seller_id")) <= left
    part = (F.col("part") + extra.cast("int")).cast(CENTS)
    return shares.select("order_id", "seller_id", "items_amount",
                         (part * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(38,9)").alias("paid_amount"))


def history_at_purchase(orders: DataFrame, order_items: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """For each order and seller, what the seller's other orders had shown before the purchase.

    ``orders`` has one current row per order. Purchases, deliveries and reviews count from their own times, so
    nothing that happens at the purchase or later changes a row.
    """
    sold = order_items.select("order_id", "seller_id").distinct().join(orders.select(
        "order_id", F.col("order_purchase_timestamp").alias("purchase_ts"),
        F.col("order_delivered_customer_date").alias("delivered_ts"),
        (whole_days("order_estimated_delivery_date", "order_delivered_customer_date") > 0).cast("int").alias("late")), "order_id")
    scores = order_reviews.where("review_score is not null").select(
        "review_id", "order_id", "review_score", "review_creation_date").distinct()
    scores = scores.groupBy("order_id", F.col("review_creation_date").alias("at")).agg(
        F.sum("review_score").alias("score"), F.count("*").alias("scores"))

    known = ["orders", "delivered", "late", "score", "scores"]
    events = [
        sold.select("seller_id", F.col("purchase_ts").alias("at"), F.lit(1).alias("orders")),
        sold.where("delivered_ts is not null").select(
            "seller_id", F.col("delivered_ts").alias("at"), F.lit(1).alias("delivered"), F.coalesce("late", F.lit(0)).alias("late")),
        sold.select("order_id", "seller_id").join(scores, "order_id").select("seller_id", "at", "score", "scores"),
        sold.select("seller_id", F.col("purchase_ts").alias("at"), "order_id"),
    ]
    rows = events[0]
    for more in events[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    rows = rows.select("seller_id", "at", "order_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in known))
    before = sums_before(rows, "seller_id", "at", known).where("order_id is not null")

    # What the order itself had shown by then, in data whose dates are out of order, doesn't count.
    early = scores.join(orders.select("order_id", "order_purchase_timestamp"), "order_id").where(
        "at < order_purchase_timestamp").groupBy("order_id").agg(F.sum("score").alias("own_score"), F.sum("scores").alias("own_scores"))
    own = F.coalesce((F.col("delivered_ts") < F.col("purchase_ts")).cast("int"), F.lit(0))
    rows = sold.withColumnRenamed("late", "own_late").join(before.drop("at"), ["order_id", "seller_id"])
    rows = rows.join(early, "order_id", "left")
    score = F.col("score") - F.coalesce("own_score", F.lit(0))
    scores_left = F.col("scores") - F.coalesce("own_scores", F.lit(0))
    return rows.select(
        "order_id", "seller_id", "purchase_ts", F.col("orders").alias("orders_before"),
        (F.col("delivered") - own).alias("delivered_before"),
        (F.col("late") - own * F.coalesce("own_late", F.lit(0))).alias("late_before"),
        F.try_divide(score, scores_left).alias("avg_review_before"))
