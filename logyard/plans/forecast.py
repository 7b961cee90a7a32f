"""Forecasting weekly units sold.

The weekly series (all materials together, and each material) are built with
Spark aggregates over a bounded history window ending at the last week with
sales, zero-filled on a generated calendar. Each series is then fitted in its
own task with ``applyInPandas``: additive Holt-Winters smoothing with a
yearly season when the history holds two full years, Holt's linear trend
otherwise, with the smoothing constants picked by one-step-ahead error on the
series itself. A group is one series with a row per week of sales, so
its size is bounded by the window, not by the data.
"""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logyard.functions import in_range, week_start
from logyard.operators.joins import goods_of_known_type, with_orders
from logyard.sources.tables import SalesTables

SEASON = 52
FORECAST_SCHEMA = "wood_type_id bigint, week date, horizon int, n_items_forecast double"


def _holt_winters(y: np.ndarray, alpha: float, beta: float, gamma: float, season: int,
                  horizon: int) -> tuple[float, np.ndarray]:
    """Additive Holt-Winters; returns (sum of squared one-step errors, forecasts)."""
    n = len(y)
    seasonal = season > 0 and n >= 2 * season
    if seasonal:
        level = y[:season].mean()
        trend = (y[season:2 * season].mean() - y[:season].mean()) / season
        s = list(y[:season] - level)
        start = season
    else:
        level = y[0]
        trend = (y[min(n - 1, 4)] - y[0]) / max(min(n - 1, 4), 1)
        s = None
        start = 1
    sse = 0.0
    for i in range(start, n):
        si = s[i - season] if seasonal else 0.0
        pred = level + trend + si
        sse += (y[i] - pred) ** 2
        new_level = alpha * (y[i] - si) + (1 - alpha) * (level + trend)
        trend = beta * (new_level - level) + (1 - beta) * trend
        if seasonal:
            s.append(gamma * (y[i] - new_level) + (1 - gamma) * si)
        level = new_level
    h = np.arange(1, horizon + 1)
    fc = level + trend * h
    if seasonal:
        fc = fc + np.array([s[n - season + ((k - 1) % season)] for k in h])
    return sse, np.maximum(fc, 0.0)


def fit_and_forecast(y: np.ndarray, horizon: int, season: int = SEASON) -> np.ndarray:
    """Forecast ``horizon`` steps, choosing smoothing constants by in-sample error."""
    if len(y) == 0:
        return np.zeros(horizon)
    if len(y) < 3:
        return np.full(horizon, float(y.mean()))
    grid = itertools.product((0.1, 0.3, 0.6), (0.0, 0.05, 0.2), (0.1, 0.3))
    best = min((_holt_winters(y, a, b, g, season, horizon) for a, b, g in grid),
               key=lambda r: r[0])
    return best[1]


def weekly_series(t: SalesTables, last_week: dt.date, history_weeks: int) -> DataFrame:
    """Zero-filled weekly units per material and in total (``wood_type_id`` NULL)
    over the ``history_weeks`` weeks ending with ``last_week``."""
    first = last_week - dt.timedelta(weeks=history_weeks - 1)
    stop = last_week + dt.timedelta(weeks=1)
    typed = goods_of_known_type(t.goods, t.wood_types).select(
        F.col("id").alias("good_id"), "wood_type_id")
    orders = t.wood_orders.where(in_range("ordered_ts", first, stop)).withColumn(
        "week", week_start("ordered_ts"))
    lines = t.lookup_join(t.order_contents.select("order_id", "good_id", "quantity"), typed,
                          "good_id", "inner", "goods", "wood_types")
    lines = with_orders(lines, orders, "week")
    totals = (lines.rollup("week", "wood_type_id")
              .agg(F.sum("quantity").alias("n_items"), F.grouping("week").alias("_gw"))
              .where(F.col("_gw") == 0).drop("_gw"))
    series_ids = t.wood_types.select(F.col("id").alias("wood_type_id")).unionByName(
        t.wood_types.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("wood_type_id")))
    weeks = F.transform(F.sequence(F.lit(0), F.lit(history_weeks - 1)),
                        lambda i: F.date_add(F.lit(first), i * 7))
    grid = series_ids.select("wood_type_id", F.explode(weeks).alias("week"))
    return grid.join(totals, [grid.week == totals.week,
                              grid.wood_type_id.eqNullSafe(totals.wood_type_id)], "left").select(
        grid.wood_type_id, grid.week, F.coalesce(totals.n_items, F.lit(0)).cast("double").alias("n_items"))


def forecast_weekly_units(t: SalesTables, horizon: int = 12,
                          last_week: dt.date | None = None) -> DataFrame:
    """Forecast units for the ``horizon`` weeks after ``last_week`` (default:
    the last full week with orders), per material and in total, from every
    week since the first order. Orders at the 1970 default date don't count."""
    dated = t.wood_orders.where(F.col("ordered_ts") >= F.lit("1970-01-02").cast("timestamp_ntz"))
    first, full = dated.agg(F.min(week_start("ordered_ts")), F.max(
        F.date_sub(week_start(F.date_add(F.to_date("ordered_ts"), 1)), 7))).first()
    last_week = last_week or full
    if first is None or last_week < first:
        return t.wood_orders.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    series = weekly_series(t, last_week, (last_week - first).days // 7 + 1)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week")
        y = pdf["n_items"].to_numpy(dtype=float)
        fc = fit_and_forecast(y, horizon)
        end = pdf["week"].iloc[-1]
        key = pdf["wood_type_id"].iloc[0]
        key = None if pd.isna(key) else int(key)
        return pd.DataFrame({
            "wood_type_id": pd.array([key] * horizon, dtype="Int64"),
            "week": [end + dt.timedelta(weeks=h) for h in range(1, horizon + 1)],
            "horizon": list(range(1, horizon + 1)),
            "n_items_forecast": fc,
        })

    return series.groupBy("wood_type_id").applyInPandas(per_series, FORECAST_SCHEMA)
