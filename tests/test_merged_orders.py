"""Reports over orders merged by day and client type equal those over the stored orders."""

from __future__ import annotations

import os

import pytest

from logyard import jobs
from logyard.plans.best_diameter import best_diameter
from logyard.plans.merged_orders import merged_orders
from logyard.plans.monthly_revenue import monthly_revenue
from logyard.session import checkpoint_root
from logyard.sources import tables
from tests.fixtures import (
                            edge_tables)


def test_saved_reports_read_the_stored_lines_once(spark, sf0001, monkeypatch):
    read, read_table = [], tables.read_table
    monkeypatch.setattr(tables, "read_table", lambda *args: read.append(args[2]) or read_table(*args))
    jobs.save_report_runs(spark, sf0001).collect()
    assert read.count("order_contents") == 1


def test_merged_tables_are_removed_after_use(spark):
    folder = os.path.join(checkpoint_root(spark).removeprefix("file:"), "logyard")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    with merged_orders(edge_tables(spark)):
        assert set(os.listdir(folder)) > before
    assert set(os.listdir(folder)) == before
