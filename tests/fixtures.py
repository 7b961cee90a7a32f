"""A small hand-built sales database whose rows each exercise one rule of
the reports (ties, rounding, NULL parts, edge weeks, unknown ids, repeated
prices, default client type, year boundaries). The rows are made up for
these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from logyard.schemas import SALES_SCHEMAS
from logyard.sources.tables import SalesTables


def _ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


ORDERS = [
    (1, 1, _ts("2017-05-28 23:59:59")),
    (2, None, _ts("2017-05-29 00:00:00")),
    (3, 2, _ts("2017-06-04 23:59:59")),
    (4, 3, _ts("2017-06-12 00:00:00")),
    (5, 99, _ts("2017-09-03 23:59:59")),
    (6, 1, _ts("2018-01-01 00:00:00")),
    (7, None, _ts("2018-12-31 23:59:59")),
    (8, 2, _ts("2019-01-01 00:00:00")),
]
LINES = [
    (1, 2, 1), (2, 2, 2), (3, 1, 3), (3, 2, 6), (3, 7, 50), (4, 2, 4), (4, 3, 5), (5, 2, 7),
    (6, 1, 2), (6, 2, 8), (6, 3, 8), (6, 7, 9), (7, 4, 4), (7, 5, 1), (7, 6, None), (8, 2, 100),
    (3, 6, 1),
]
GOODS = [
    (1, 1, "10.00", 30), (2, 1, "15.00", 45), (3, 2, "15.00", 40), (4, 4, "10.50", 35),
    (5, 3, "20.00", 60), (6, 5, "20.00", None), (7, 99, "9.00", 25),
]
WOOD_TYPES = [(1, True, False), (2, False, True), (3, False, False), (4, None, True), (5, None, False)]
CLIENTS = [(1, "shipyards"), (2, "traders"), (3, None)]
PRICES = [
    (1, "2017-01-01", "5.00"), (2, "2017-01-01", "10.10"), (2, "2018-01-01", "11.00"),
    (3, "2018-01-01", "20.00"), (3, "2018-07-01", "21.00"), (4, "2018-01-01", "7.25"),
    (5, "2018-01-01", "30.00"), (6, "2017-01-01", "30.00"),
]

EXPECTED_BEST_DIAMETER = [
    ("9 m 25 cm", 9), ("10 m 30 cm", 2), ("11 m 35 cm", 4), ("15 m 40 cm", 8), ("20 m  cm", None),
]
EXPECTED_WEEKLY_UNITS = [
    (dt.date(2017, 5, 29), 12, None), (dt.date(2017, 6, 5), 0, -12), (dt.date(2017, 6, 12), 9, 9),
    (dt.date(2017, 6, 19), 0, -9), (dt.date(2017, 6, 26), 0, 0), (dt.date(2017, 7, 3), 0, 0),
    (dt.date(2017, 7, 10), 0, 0), (dt.date(2017, 7, 17), 0, 0), (dt.date(2017, 7, 24), 0, 0),
    (dt.date(2017, 7, 31), 0, 0), (dt.date(2017, 8, 7), 0, 0), (dt.date(2017, 8, 14), 0, 0),
    (dt.date(2017, 8, 21), 0, 0), (dt.date(2017, 8, 28), 7, 7),
]
EXPECTED_MONTHLY_REVENUE = [
    ("2017-05", "retail", Decimal("20.20")), ("2017-05", "shipyards", Decimal("10.10")),
    ("2017-06", "traders", Decimal("60.60")), ("2017-06", "retail", Decimal("40.40")),
    ("2017-09", "retail", Decimal("70.70")), ("2018-01", "shipyards", Decimal("416.00")),
    ("2018-12", "retail", Decimal("29.00")),
]


def edge_tables(spark: SparkSession) -> SalesTables:
    s = SALES_SCHEMAS
    return SalesTables(
        wood_orders=spark.createDataFrame([(*r, None) for r in ORDERS], s["wood_orders"]),
        order_contents=spark.createDataFrame(LINES, s["order_contents"]),
        goods=spark.createDataFrame(
            [(i, w, Decimal(length), d, None) for i, w, length, d in GOODS], s["goods"]),
        wood_types=spark.createDataFrame([(i, f"type {i}", a, b) for i, a, b in WOOD_TYPES],
                                         s["wood_types"]),
        buyers=spark.createDataFrame([(i, c, None) for i, c in CLIENTS], s["buyers"]),
        prices=spark.createDataFrame(
            [(g, dt.date.fromisoformat(d), Decimal(p)) for g, d, p in PRICES], s["prices"]),
    )
