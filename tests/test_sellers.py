"""Payouts and seller histories on small orders made up for the test."""

from decimal import Decimal

import pytest

from emporium.operators import sellers


def payouts(spark, items, payments):
    items = spark.createDataFrame([(o, s, None if p is None else Decimal(p), Decimal(f)) for o, s, p, f in items],
                                  "order_id string, seller_id string, price decimal(27,9), freight_value decimal(27,9)")
    payments = spark.createDataFrame([(o, Decimal(v)) for o, v in payments], "order_id string, payment_value decimal(27,9)")
    rows = sellers.allocate_payments(items, payments).collect()
    return {(r.order_id, r.seller_id): (str(r.items_amount.normalize()), str(r.paid_amount.quantize(Decimal("0.01")))) for r in rows}


def test_every_cent_is_paid_out(spark):
    items = [("thirds", s, "10", "0") for s in "cab"] + [("odd", "a", "1", "1"), ("odd", "a", None, "1"), ("odd", "b", "1", "0")]
    items += [("free", "a", "0", "0"), ("free", "b", "0", "0"), ("minus", "a", "-5", "0"), ("minus", "b", "9", "0"),
              ("refund", "a", "1", "0"), ("refund", "b", "2", "0"), ("unpaid", "a", "1", "0"), ("half", "a", "3", "0")]
    payments = [("thirds", "50"), ("thirds", "50"), ("odd", "0.02"), ("free", "0.03"), ("minus", "1.01"), ("refund", "-0.10"),
                ("half", "0.005"), ("elsewhere", "7")]
    assert payouts(spark, items, payments) == {
        ("thirds", "a"): ("1E+1", "33.34"), ("thirds", "b"): ("1E+1", "33.33"), ("thirds", "c"): ("1E+1", "33.33"),
        ("odd", "a"): ("3", "0.02"), ("odd", "b"): ("1", "0.00"),
        ("free", "a"): ("0", "0.02"), ("free", "b"): ("0", "0.01"),
        ("minus", "a"): ("-5", "0.51"), ("minus", "b"): ("9", "0.50"),
        # -3.33 and -6.67 cents are cut to -4 and -7; the cent left over goes to the larger part cut off
        ("refund", "a"): ("1", "-0.03"), ("refund", "b"): ("2", "-0.07"),
        ("unpaid", "a"): ("1", "0.00"), ("half", "a"): ("3", "0.01")}


def history(spark, orders, items, reviews):
    time = "timestamp_seconds({0} * 86400) {0}".format
    orders = spark.createDataFrame(orders, "order_id string, order_purchase_timestamp int, order_delivered_customer_date int, "
                                           "order_estimated_delivery_date int").selectExpr(
        "order_id", *map(time, ["order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"]))
    items = spark.createDataFrame(items, "order_id string, seller_id string")
    reviews = spark.createDataFrame(reviews, "review_id string, order_id string, review_score long, review_creation_date int")
    reviews = reviews.selectExpr("review_id", "order_id", "review_score", time("review_creation_date"))
    return {(r.order_id, r.seller_id): tuple(r)[3:] for r in sellers.history_at_purchase(orders, items, reviews).collect()}


ORDERS = [("a", 10, 15, 13), ("b", 10, 12, 20), ("c", 15, None, 20), ("d", 16, 14, 10), ("e", 30, 31, 40)]
ITEMS = [("a", "s"), ("a", "s"), ("b", "s"), ("c", "s"), ("d", "s"), ("e", "s"), ("b", "t"), ("x", "s")]
REVIEWS = [("1", "a", 5, 15), ("1", "a", 5, 15), ("2", "b", 2, 13), ("3", "d", 1, 12), ("4", "b", None, 11)]


def test_only_earlier_events_of_other_orders_count(spark):
    before = {("a", "s"): (0, 0, 0, None), ("b", "s"): (0, 0, 0, None), ("b", "t"): (0, 0, 0, None),
              ("c", "s"): (2, 2, 1, 1.5), ("d", "s"): (3, 2, 1, 3.5), ("e", "s"): (4, 3, 2, pytest.approx(8 / 3))}
    assert history(spark, ORDERS, ITEMS, REVIEWS) == before
    later = [("a", 10, 15, 13), ("b", 10, 12, 20), ("c", 15, 16, 0), ("d", 16, 14, 10)]
    changed = history(spark, later, ITEMS, [*REVIEWS, ("5", "c", 5, 16)])
    assert changed == {key: value for key, value in before.items() if key[0] != "e"}
