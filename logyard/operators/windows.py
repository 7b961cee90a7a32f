"""Ranking, top row per group, period deltas and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition_by: Sequence, order_by: Sequence,
                name: str = "rk") -> DataFrame:
    """Number rows 1..k within each partition in the given order (no ties)."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))


def first_per_group(df: DataFrame, group_by: Sequence[str],
                    order_by: Sequence[tuple[str, bool, bool]],
                    payload: Sequence[str]) -> DataFrame:
    """The single first row of each group, as an aggregate.

    ``order_by`` lists ``(column, descending, nulls_first)`` for numeric
    columns. The ordering is encoded into a struct whose minimum is the wanted
    row, so the work is a hash aggregate with a map-side partial step: a group
    holding a third of all rows is reduced inside each task before the shuffle
    and never lands whole on one task, unlike a window over that group.
    """
    fields: list[Column] = []
    for i, (c, desc, nulls_first) in enumerate(order_by):
        col = F.col(c)
        fields.append((col.isNotNull() if nulls_first else col.isNull()).alias(f"_n{i}"))
        fields.append((-col if desc else col).alias(f"_v{i}"))
    fields += [F.col(p).alias(p) for p in payload]
    best = F.min(F.struct(*fields)).alias("_best")
    return df.groupBy(*group_by).agg(best).select(
        *group_by, *[F.col(f"_best.{p}").alias(p) for p in payload])


def lag_delta(df: DataFrame, order_col: str, value_col: str,
              partition_by: Sequence[str] = (), name: str = "delta") -> DataFrame:
    """``value - previous value`` in ``order_col`` order; NULL for the first row.

    Meant for aggregated series (one row per period and series); without
    ``partition_by`` the window runs in a single task, which is right only
    for such bounded inputs.
    """
    w = Window.partitionBy(*partition_by).orderBy(order_col)
    return df.withColumn(name, F.col(value_col) - F.lag(value_col).over(w))


def share_scores(df: DataFrame, column: str, scores: int = 5, stretches: int = 200) -> DataFrame:
    """``df`` with ``<column>_score``: 1 plus the whole part of ``scores`` times the share of
    rows with a lower ``column``. Equal values score alike; NULL is lower than any value.

    The distinct values are cut into stretches at estimated percentiles. Each stretch adds
    up its own counts, and a table of one row per stretch says how many rows lie below it,
    so no task sorts all values.
    """
    counts = df.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    cuts = df.agg(F.percentile_approx(column, [i / stretches for i in range(1, stretches)], 100 * stretches)
                  .alias("_cuts"), F.count(F.lit(1)).alias("_all"))
    placed = counts.crossJoin(F.broadcast(cuts)).withColumn(
        "_stretch", F.coalesce(F.size(F.filter("_cuts", lambda cut: cut < F.col("_value"))), F.lit(0))).drop("_cuts")
    upto = Window.partitionBy("_stretch").orderBy(F.col("_value").asc_nulls_first())
    before = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    below = placed.groupBy("_stretch").agg(F.sum("_n").alias("_size")).select(
        "_stretch", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_below"))
    lower = F.col("_below") + F.sum("_n").over(upto) - F.col("_n")
    scored = placed.join(F.broadcast(below), "_stretch").select(
        "_value", (1 + F.floor(scores * lower / F.col("_all"))).cast("int").alias(f"{column}_score"))
    return df.join(scored, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")


def running_total(df: DataFrame, partition_by: Sequence, order_col: str,
                  value_col: str, name: str) -> DataFrame:
    """Sum of ``value_col`` over rows up to and including this one."""
    w = (Window.partitionBy(*partition_by).orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.sum(value_col).over(w))


def row_ordinal(df: DataFrame, order_by: Sequence, name: str = "row_no") -> DataFrame:
    """Number the rows of a finished (aggregated, bounded) report from 0."""
    w = Window.orderBy(*order_by)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("int"))
