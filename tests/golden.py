"""A small hand-worked marketplace: every edge case of the models in a few rows.

Ids, names and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from emporium.schemas import RAW_SCHEMAS
from emporium.sources.raw import FrameTables


def _ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def _money(text: str | None):
    return None if text is None else Decimal(text)


ROWS = {
    "raw_customers": [
        ("c1", "u1", 1037, "sao paulo", "SP"),
        ("c2", "u1", 20000, "rio de janeiro", "RJ"),
        ("c3", "u3", 30000, "belo horizonte", "MG"),
    ],
    "raw_geolocation": [
        (1037, -23.5, -46.5, "sao paulo", "SP"),
        (1037, -23.5, -46.5, "sao paulo", "SP"),
    ],
    "raw_orders": [
        ("o1", "c1", "delivered", _ts("2018-01-01 23:30:00"), _ts("2018-01-02 00:10:00"),
         _ts("2018-01-03 09:00:00"), _ts("2018-01-08 12:00:00"), _ts("2018-01-10 00:00:00")),
        ("o2", "c1", "delivered", _ts("2018-02-03 10:00:00"), _ts("2018-02-04 11:59:59"),
         _ts("2018-02-06 08:00:00"), _ts("2018-02-15 23:59:59"), _ts("2018-02-15 00:00:00")),
        ("o3", "c2", "delivered", _ts("2017-10-14 12:00:00"), _ts("2017-10-15 11:00:00"),
         _ts("2017-10-17 08:00:00"), _ts("2017-10-30 12:00:00"), _ts("2017-10-25 00:00:00")),
        ("o4", "c2", "canceled", _ts("2018-03-01 01:00:00"), None, None, None,
         _ts("2018-03-20 00:00:00")),
    ],
    "raw_order_items": [
        ("o1", 1, "p1", "s1", _ts("2018-01-05 00:00:00"), _money("100.00"), _money("10.50")),
        ("o1", 2, "p2", "s1", _ts("2018-01-05 00:00:00"), _money("50.25"), _money("5.00")),
        ("o2", 1, "p3", "s2", _ts("2018-02-07 00:00:00"), _money("20.00"), None),
        ("o2", 2, "p1", "s2", _ts("2018-02-07 00:00:00"), _money("30.00"), _money("3.00")),
        ("o3", 1, "p9", "s9", _ts("2017-10-18 00:00:00"), _money("0.10"), _money("0.20")),
    ],
    "raw_order_payments": [
        ("o1", 1, "credit_card", 3, _money("150.00")),
        ("o1", 2, "voucher", 1, _money("15.75")),
        ("o2", 1, None, 1, _money("53.00")),
        ("o4", 1, "bank_slip", 1, _money("9.99")),
    ],
    "raw_order_reviews": [
        ("r1", "o1", 5, "great", "fast, well packed", _ts("2018-01-09 00:00:00"),
         _ts("2018-01-09 10:00:00")),
        ("r2", "o1", 4, None, None, _ts("2018-01-11 00:00:00"), _ts("2018-01-12 10:00:00")),
        ("r3", "o2", None, None, None, _ts("2018-02-16 00:00:00"), None),
        ("r4", "o3", 1, "late", "não gostei", _ts("2017-10-31 00:00:00"),
         _ts("2017-11-01 09:00:00")),
    ],
    "raw_products": [
        ("p1", "livros", 20, 200, 1, 500, 20, 3, 14),
        ("p2", "jogos", 30, 300, 2, 900, 30, 8, 30),
        ("p3", None, None, None, None, None, None, None, None),
    ],
    "raw_sellers": [
        ("s1", 13000, "campinas", "SP"),
        ("s2", 80000, "curitiba", "PR"),
    ],
    "raw_product_category_translation": [
        ("livros", "books"),
        ("flores", "flowers"),
    ],
}


def golden_tables(spark: SparkSession, changes: dict[str, list[tuple]] | None = None) -> FrameTables:
    """The golden tables, with whole tables optionally swapped for planted faults."""
    rows = {**ROWS, **(changes or {})}
    frames = {name: spark.createDataFrame(rows[name], RAW_SCHEMAS[name]) for name in RAW_SCHEMAS}
    return FrameTables(spark, "", frames=frames)
