"""Jobs that group lines deal them out by number, so a task's memory stays bounded."""

from __future__ import annotations

import pytest

from logyard.plans.monthly_revenue import monthly_revenue
from logyard.plans.purchases import goods_bought_together
from logyard.plans.relations import largest_order_per_buyer
from logyard.sources import tables
from tests.fixtures import EXPECTED_MONTHLY_REVENUE, LINES, edge_tables
from tests.test_plans import plan_of


@pytest.fixture()
def one_line_a_task(monkeypatch):
    monkeypatch.setattr(tables, "LINES_PER_TASK", 1)


def test_orders_are_totalled_in_bounded_tasks(spark, one_line_a_task):
    largest = largest_order_per_buyer(edge_tables(spark))
    assert f", {len(LINES)}), REPARTITION_BY_NUM" in plan_of(largest)
    assert {tuple(r) for r in largest.collect()} == {(1, 6, 27), (2, 8, 100), (3, 4, 9), (99, 5, 7)}


def test_product_pairs_are_counted_in_bounded_tasks(spark, one_line_a_task):
    pairs = goods_bought_together(edge_tables(spark))
    assert f", {len(LINES)}), REPARTITION_BY_NUM" in plan_of(pairs)
    found = {(r["good_a"], r["good_b"]): (r["n_orders"], r["lift"]) for r in pairs.collect()}
    assert found[(1, 2)] == (2, 2 * 8 / (2 * 7))
    assert len(found) == 12


def test_revenue_over_a_large_catalogue_is_summed_in_bounded_tasks(spark, one_line_a_task, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROW_LIMIT", 0)
    report = monthly_revenue(edge_tables(spark))
    assert plan_of(report).count(f", {len(LINES)}), REPARTITION_BY_NUM") >= 2
    assert [tuple(r) for r in report.collect()] == EXPECTED_MONTHLY_REVENUE
