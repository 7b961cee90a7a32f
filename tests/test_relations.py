"""The relations behind the reports, with every result worked out by hand from
the small edge-case tables and two lines more: one of an order and one of a
product that don't exist. The rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from logyard.plans import best_diameter as bd
from logyard.plans import relations as rel
from logyard.plans import revenue as rv
from logyard.schemas import SALES_SCHEMAS
from tests.fixtures import edge_tables


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _money(*rows: tuple) -> list[tuple]:
    """Rows whose last value is an amount given as text."""
    return [(*row[:-1], None if row[-1] is None else Decimal(row[-1])) for row in rows]


def _per_order(*values) -> list[tuple]:
    return list(enumerate(values, 1))


TYPES = ("shipyards", None, "traders", None, None, "shipyards", None, "traders")
DAYS = ("2017-05-28", "2017-05-29", "2017-06-04", "2017-06-12", "2017-09-03", "2018-01-01", "2018-12-31", "2019-01-01")
# Rows in this order.
ORDERED = {
    rel.monthly_units_with_delta: [("2017-05", 9, None), ("2017-06", 69, 60), ("2017-09", 7, -62), ("2018-01", 27, 20),
                                   ("2018-12", 5, -22), ("2019-01", 100, 95)],
    rel.catalogue_by_size: [(7, Decimal(9), 25), (1, Decimal(10), 30), (4, Decimal("10.5"), 35), (3, Decimal(15), 40),
                            (2, Decimal(15), 45), (5, Decimal(20), 60), (6, Decimal(20), None)],
    rel.monthly_units_by_wood_type: [
        ("2017-05", 1, 3), ("2017-06", 99, 50), ("2017-06", 1, 13), ("2017-06", 2, 5), ("2017-06", 5, 1),
        ("2017-09", 1, 7), ("2018-01", 1, 10), ("2018-01", 99, 9), ("2018-01", 2, 8), ("2018-12", 5, None),
        ("2018-12", 4, 4), ("2018-12", 3, 1), ("2019-01", 1, 100)],
    bd.best_diameter_with_ordinal: [(0, "9 m 25 cm", 9), (1, "10 m 30 cm", 2), (2, "11 m 35 cm", 4),
                                    (3, "15 m 40 cm", 8), (4, "20 m  cm", None)],
}


@pytest.fixture(scope="module")
def tables(spark):
    tables = edge_tables(spark)
    more = spark.createDataFrame([(99, 1, 5), (1, 88, 6)], SALES_SCHEMAS["order_contents"])
    return tables.replace(order_contents=tables.order_contents.union(more))


@pytest.mark.parametrize("relation", ORDERED, ids=lambda relation: relation.__name__)
def test_ordered_rows(tables, relation):
    assert [tuple(row) for row in relation(tables).collect()] == ORDERED[relation]


def _typed(rows: list[tuple], df) -> list[tuple]:
    """Amounts and lengths with as many decimals as their columns have."""
    scales = [getattr(field.dataType, "scale", None) for field in df.schema]
    return [tuple(value.quantize(Decimal(1).scaleb(-scale)) if isinstance(value, Decimal) else value
                  for value, scale in zip(row, scales)) for row in rows]


def test_joined_lines(tables):
    got = {tuple(row) for row in rel.lines_with_orders(tables).collect()}
    assert len(got) == 18 and (1, 88, 6, 1, dt.datetime(2017, 5, 28, 23, 59, 59)) in got
    assert (7, 6, None, None, dt.datetime(2018, 12, 31, 23, 59, 59)) in got and not [row for row in got if row[0] == 99]
    got = {tuple(row) for row in rel.lines_with_goods_and_types(tables).collect()}
    assert len(got) == 16 and not [row for row in got if row[1] in (7, 88)]
    assert (99, 1, 5, Decimal(10), 30, 1, True, False) in got and (7, 4, 4, Decimal("10.5"), 35, 4, None, True) in got
    prices = {(row.order_id, row.good_id, row.date_start, row.price) for row in rv.priced_lines(tables).collect()}
    assert len(prices) == 12 and {row for row in prices if row[:2] == (6, 3)} == {
        (6, 3, _day("2018-01-01"), Decimal(20)), (6, 3, _day("2018-07-01"), Decimal(21))}
