"""Held-out quality of the segment model and of the weekly forecast."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from logyard.plans.forecast import fit_and_forecast, forecast_weekly_units, weekly_series
from logyard.sources.tables import load_sales_tables


def test_forecast_beats_naive_on_held_out_weeks(spark, data_root):
    t = load_sales_tables(spark, f"{data_root}/sf0.1")
    cutoff = dt.date(2019, 3, 25)
    horizon = 12
    fc = forecast_weekly_units(t, horizon=horizon, last_week=cutoff).where(
        F.col("wood_type_id").isNull()).orderBy("horizon").collect()
    assert [r["horizon"] for r in fc] == list(range(1, horizon + 1))
    future = weekly_series(t, cutoff + dt.timedelta(weeks=horizon), horizon).where(
        F.col("wood_type_id").isNull()).orderBy("week").collect()
    actual = np.array([r["n_items"] for r in future])
    history = weekly_series(t, cutoff, 8).where(F.col("wood_type_id").isNull()).orderBy("week").collect()
    naive = np.full(horizon, np.mean([r["n_items"] for r in history]))
    ours = np.array([r["n_items_forecast"] for r in fc])
    assert np.mean(np.abs(ours - actual)) < np.mean(np.abs(naive - actual))


def test_fit_and_forecast_follows_a_seasonal_pattern():
    weeks = np.arange(156)
    y = 100 + 50 * np.sin(2 * np.pi * weeks / 52)
    fc = fit_and_forecast(y, 13)
    expected = 100 + 50 * np.sin(2 * np.pi * np.arange(156, 169) / 52)
    assert np.max(np.abs(fc - expected)) < 10


def test_fit_and_forecast_handles_short_and_empty_series():
    assert list(fit_and_forecast(np.array([]), 3)) == [0, 0, 0]
    assert list(fit_and_forecast(np.array([4.0, 6.0]), 2)) == [5.0, 5.0]
