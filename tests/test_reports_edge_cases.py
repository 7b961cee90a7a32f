"""The three reports on the hand-built fixture, rows and order exact."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from logyard.plans.best_diameter import best_diameter, best_diameter_every_year, ranked_sizes
from logyard.plans.monthly_revenue import (monthly_revenue, revenue_pivot, revenue_share,
                                           revenue_year_over_year, revenue_year_to_date)
from tests.fixtures import (EXPECTED_BEST_DIAMETER, EXPECTED_MONTHLY_REVENUE,
                            edge_tables)


@pytest.fixture(scope="module")
def tables(spark):
    return edge_tables(spark)


def test_best_diameter(tables):
    rows = [tuple(r) for r in best_diameter(tables, 2018).collect()]
    assert rows == EXPECTED_BEST_DIAMETER


def test_best_diameter_tie_goes_to_smaller_diameter(tables):
    ranked = {(r["length"], r["diameter"]): r["rk"] for r in ranked_sizes(tables, 2018).collect()}
    assert ranked[(Decimal("15.00"), 40)] == 1
    assert ranked[(Decimal("15.00"), 45)] == 2


def test_best_diameter_every_year_agrees_with_single_year(tables):
    every = best_diameter_every_year(tables).where("year = 2018").orderBy("length_m").collect()
    assert [(r["type"], r["n_items"]) for r in every] == EXPECTED_BEST_DIAMETER


def test_monthly_revenue(tables):
    rows = [tuple(r) for r in monthly_revenue(tables).collect()]
    assert rows == EXPECTED_MONTHLY_REVENUE


def test_monthly_revenue_other_default(tables):
    rows = {(r[0], r[1]) for r in monthly_revenue(tables, 10, "розница").collect()}
    assert ("2017-09", "розница") in rows


def test_pivot_keeps_months_without_categories(tables):
    rows = [tuple(r) for r in revenue_pivot(monthly_revenue(tables)).collect()]
    assert rows[0] == ("2017-05", Decimal("20.20"), Decimal("10.10"), None)
    assert [r[0] for r in rows] == ["2017-05", "2017-06", "2017-09", "2018-01", "2018-12"]


def test_derived_revenue_reports(tables):
    report = monthly_revenue(tables)
    yoy = {(r[0], r[1]): r for r in revenue_year_over_year(report).collect()}
    assert yoy[("2018-01", "shipyards")]["prev_revenue"] is None
    ytd = {(r[0], r[1]): r["ytd_revenue"] for r in revenue_year_to_date(report).collect()}
    assert ytd[("2017-09", "retail")] == Decimal("20.20") + Decimal("40.40") + Decimal("70.70")
    shares = [r["share"] for r in revenue_share(report).where("month = '2017-06'").collect()]
    assert abs(sum(shares) - 1.0) < 1e-12


def test_unpriced_revenue_uses_nearest_year_price(spark, tables):
    from logyard.plans.quality import unpriced_revenue_estimate
    from logyard.schemas import SALES_SCHEMAS
    # Made-up prices: good 2 is priced in 2016 (two rows on its latest date)
    # and 2019, good 3 only in 2019, good 4 never (good 5 has only a NULL price).
    prices = spark.createDataFrame([
        (2, dt.date(2016, 1, 1), Decimal("9.00")), (2, dt.date(2016, 7, 1), Decimal("9.50")),
        (2, dt.date(2016, 7, 1), Decimal("9.70")), (2, dt.date(2019, 1, 1), Decimal("12.00")),
        (3, dt.date(2019, 1, 1), Decimal("22.00")), (5, dt.date(2015, 1, 1), None),
    ], SALES_SCHEMAS["prices"])
    rows = {(r["year"], r["good_id"]): r for r in
            unpriced_revenue_estimate(tables.replace(prices=prices)).collect()}
    assert rows[(2017, 2)]["est_price"] == Decimal("9.70")
    assert rows[(2018, 2)]["est_price"] == Decimal("9.70")
    assert rows[(2018, 2)]["est_revenue"] == Decimal("9.70") * 8
    assert rows[(2018, 3)]["est_price"] == Decimal("22.00")
    assert rows[(2018, 4)]["est_price"] is None and rows[(2018, 4)]["est_revenue"] is None
