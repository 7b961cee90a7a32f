"""Behaviour of the jobs that write: replacing, restarting, merging,
streaming with restarts, quarantining, schema checks and JDBC reads."""

from __future__ import annotations

import glob
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logyard import jobs
from logyard.plans.best_diameter import best_diameter
from logyard.plans.monthly_revenue import monthly_revenue
from logyard.plans.quality import split_lines
from logyard.schemas import ORDER_CONTENTS
from logyard.sources.tables import SchemaMismatch, load_sales_tables, read_declared
from logyard.streaming.reports import line_stream, run_monthly_revenue, run_weekly_units
from tests.fixtures import edge_tables


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_split_lines_loses_and_doubles_nothing(spark, odd, scratch):
    t = load_sales_tables(spark, odd)
    clean, quarantine = split_lines(spark, t, os.path.join(scratch, "lines"))
    stored = t.order_contents.count()
    assert clean.count() + quarantine.count() == stored
    reasons = {r[0] for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"no_order", "no_good", "no_quantity", "bad_quantity"}
    assert clean.where("quantity IS NULL OR quantity <= 0").count() == 0


def test_declared_schema_rejects_other_types(spark, scratch):
    path = os.path.join(scratch, "lines")
    spark.createDataFrame([(1, 2, 3)], "order_id bigint, good_id bigint, quantity bigint") \
        .write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, ORDER_CONTENTS)


def test_scan_keeps_every_stored_row(spark, odd):
    assert _rows(jobs.scan_table(spark, odd)) == _rows(spark.read.parquet(f"{odd}/order_contents.parquet"))


def _stage_lines(spark, t, folder, n_files):
    lines = t.order_contents.withColumn("_part", F.col("order_id") % n_files)
    for k in range(n_files):
        lines.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"chunk-{k}"))


def test_stream_weekly_restart_counts_each_line_once(spark, sf0001, scratch):
    t = load_sales_tables(spark, sf0001)
    staged = os.path.join(scratch, "staged")
    arrivals = os.path.join(scratch, "arrivals")
    os.makedirs(arrivals)
    _stage_lines(spark, t, staged, 3)
    parts = [sorted(glob.glob(os.path.join(staged, f"chunk-{k}", "*.parquet")))[0] for k in range(3)]
    root = os.path.join(scratch, "weekly")
    os.link(parts[0], os.path.join(arrivals, "a.parquet"))
    run_weekly_units(spark, line_stream(spark, arrivals, max_files_per_trigger=1), t, root)
    for k, p in enumerate(parts[1:], 1):
        os.link(p, os.path.join(arrivals, f"b{k}.parquet"))
    # Restart from the same checkpoint: only the new files are processed.
    result = run_weekly_units(spark, line_stream(spark, arrivals, max_files_per_trigger=1), t, root)
    batch = jobs.stream_weekly_units(spark, sf0001)
    assert _rows(result) == _rows(batch)


def test_stream_monthly_matches_report(spark, sf0001, scratch):
    t = load_sales_tables(spark, sf0001)
    staged = os.path.join(scratch, "staged")
    _stage_lines(spark, t, staged, 4)
    lines = line_stream(spark, os.path.join(staged, "chunk-*"), max_files_per_trigger=1)
    result = run_monthly_revenue(spark, lines, t, os.path.join(scratch, "monthly"))
    assert _rows(result) == _rows(monthly_revenue(t))


def test_edge_fixture_month_labels_use_calendar_year(spark):
    t = edge_tables(spark)
    months = {r[0] for r in monthly_revenue(t).collect()}
    assert "2018-12" in months


def test_report_jobs_save_and_replace(spark, sf0001):
    first = [tuple(r) for r in jobs.report_weekly_units(spark, sf0001).collect()]
    second = [tuple(r) for r in jobs.report_weekly_units(spark, sf0001).collect()]
    assert first == second and len(first) == 14
    best = [tuple(r) for r in jobs.report_best_diameter(spark, sf0001).collect()]
    assert best == [tuple(r) for r in jobs.report_best_diameter(spark, sf0001).collect()]


def test_command_line_runner_lists_and_runs_jobs(spark, sf0001, scratch):
    from logyard.__main__ import job_names, main
    assert {"report_best_diameter", "report_weekly_units", "report_monthly_revenue"} <= set(job_names())
    out = os.path.join(scratch, "cli")
    assert main(["report_weekly_units", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 14


def test_split_lines_rerun_replaces_its_partitions(spark, sf0001, scratch):
    t = load_sales_tables(spark, sf0001)
    out = os.path.join(scratch, "lines")
    split_lines(spark, t, out)
    clean, quarantine = split_lines(spark, t, out)
    assert clean.count() + quarantine.count() == t.order_contents.count()


def test_streams_read_tables_kept_as_folders(spark, sf0001, scratch):
    from logyard import jobs
    from logyard.schemas import SALES_SCHEMAS
    for name in SALES_SCHEMAS:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    weeks = _rows(jobs.stream_weekly_units(spark, scratch))
    assert weeks and weeks == _rows(jobs.stream_weekly_units(spark, sf0001))
