"""Order values, retention and saved report runs on the hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from logyard import jobs
from logyard.__main__ import job_parameters
from logyard.plans.purchases import buyer_retention, goods_bought_together, order_values
from tests.fixtures import edge_tables


@pytest.fixture(scope="module")
def tables(spark):
    return edge_tables(spark)


def test_order_values_use_the_price_of_the_day(tables):
    rows = {r["id"]: tuple(r)[1:] for r in order_values(tables).collect()}
    assert len(rows) == 8
    assert rows[1] == (1, 0, Decimal("10.10"))
    assert rows[3] == (4, 1, Decimal("105.60"))
    assert rows[7] == (3, 0, Decimal("59.00"))
    assert rows[8] == (1, 0, Decimal("1100.00"))


def test_buyers_return_in_later_months(tables):
    rows = {(r["cohort"], r["months_since"]): (r["n_buyers"], r["cohort_size"])
            for r in buyer_retention(tables).collect()}
    assert rows == {("2017-05", 0): (1, 1), ("2017-05", 8): (1, 1), ("2017-06", 0): (2, 2),
                    ("2017-06", 19): (1, 2), ("2017-09", 0): (1, 1)}


def test_products_of_one_order_are_paired_once(tables):
    rows = {(r["good_a"], r["good_b"]): (r["n_orders"], r["lift"])
            for r in goods_bought_together(tables).collect()}
    assert rows[(1, 2)] == (2, 2 * 8 / (2 * 7))
    assert rows[(4, 5)] == (1, 8.0)
    assert all(a < b for a, b in rows)


def test_report_runs_lie_side_by_side(spark, sf0001):
    first = {(r["report"], r["parameters"]): (r["n_rows"], r["total"])
             for r in jobs.save_report_runs(spark, sf0001).collect()}
    assert len(first) == 6
    for year in (2017, 2018):
        alone = jobs.report_best_diameter(spark, sf0001, year).collect()
        assert first["report_best_diameter", f"year={year}"] == (
            len(alone), sum(r["n_items"] or 0 for r in alone))


def test_parameters_from_the_command_line():
    assert job_parameters(jobs.report_best_diameter, ["year=2017"]) == {"year": 2017}
    assert job_parameters(jobs.report_weekly_units, ["end=2018-08-31"]) == {"end": dt.date(2018, 8, 31)}
    assert job_parameters(jobs.report_monthly_revenue, ["length_over=5.5", "default_type=x"]) == {
        "length_over": Decimal("5.5"), "default_type": "x"}
    with pytest.raises(SystemExit):
        job_parameters(jobs.report_best_diameter, ["month=1"])
