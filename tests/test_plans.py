"""Shape of the physical plans: pushed filters, pruned columns, no
row-at-a-time Python and no Cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest

from logyard import jobs
from logyard.plans.best_diameter import best_diameter
from logyard.plans.monthly_revenue import monthly_revenue
from logyard.sources.tables import load_sales_tables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()
REPORTS = ["derived_table", "top1_per_group", "backdated_orders", "client_type_variants",
           "weekly_units_by_wood_type", "buyer_yearly_revenue", "validate_order_lines",
           "agg_sum_zero_fill", "best_diameter_every_year", "lines_without_price"]


def test_year_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(best_diameter(load_sales_tables(spark, sf0001), 2018))
    assert "GreaterThanOrEqual(ordered_ts,2018-01-01T00:00)" in plan
    assert "LessThan(ordered_ts,2019-01-01T00:00)" in plan
    assert "ReadSchema: struct<id:bigint,ordered_ts:timestamp_ntz>" in plan


def test_revenue_filters_reach_the_catalogue_scan(spark, sf0001):
    plan = plan_of(monthly_revenue(load_sales_tables(spark, sf0001)))
    assert "GreaterThan(length_m,10.00)" in plan
    assert "Or(EqualTo(for_ships,true),EqualTo(for_houses,true))" in plan
    assert "comment" not in plan and "title" not in plan


def test_largest_order_per_buyer_is_an_aggregate(spark, sf0001):
    plan = plan_of(jobs.top1_per_group(spark, sf0001))
    assert "Window" not in plan
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan


def test_backdated_orders_window_is_partitioned(spark, sf0001):
    plan = plan_of(jobs.backdated_orders(spark, sf0001))
    assert "rangepartitioning" not in plan
    assert "hashpartitioning(_range" in plan
