"""Best-selling diameter per log length.

Plan: orders of the year (a range predicate pushed to the scan) are joined to
their lines by ``order_id`` (the one large shuffle join), units are summed per
product with a map-side partial aggregate (the hot product is combined inside
each task), the small per-product totals meet the broadcast catalogue, and
the ranking runs on one row per (length, diameter) - a table the size of the
catalogue, not of the sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logyard.functions import in_range, order_year, size_label
from logyard.operators.joins import with_orders
from logyard.operators.windows import rank_within, row_ordinal
from logyard.sources.tables import SalesTables

# Report order and ranking: larger totals first (NULL counts as largest),
# equal totals by smaller diameter, NULL diameter last.
def _rank_order() -> list:
    return [F.col("n_items").desc_nulls_first(), F.col("diameter").asc_nulls_last()]


def _size_totals(t: SalesTables, lines: DataFrame, keys: list[str]) -> DataFrame:
    """Units per ``keys`` + (length, diameter) of lines with a known product.

    With a catalogue that passes its size check, each line probes the
    broadcast catalogue and the lines aggregate straight to the size groups.
    Otherwise units are first summed per product (map-side combined) and only
    those sums meet the catalogue in a shuffle join.
    """
    goods = t.goods.select(F.col("id").alias("good_id"), F.col("length_m").alias("length"),
                           F.col("diameter_cm").alias("diameter"))
    if t.is_small("goods"):
        sized = lines.join(F.broadcast(goods), "good_id")
        return (sized.groupBy(*keys, "length", "diameter")
                .agg(F.sum("quantity").cast("bigint").alias("n_items")))
    per_good = lines.groupBy(*keys, "good_id").agg(F.sum("quantity").alias("n_items"))
    return (per_good.join(goods, "good_id")
            .groupBy(*keys, "length", "diameter")
            .agg(F.sum("n_items").cast("bigint").alias("n_items")))


def unit_totals_by_size(t: SalesTables, year: int = 2018, last_year: int | None = None) -> DataFrame:
    """Units per (length, diameter) among lines of orders placed from ``year``
    through ``last_year`` (default: ``year`` alone)."""
    last = year if last_year is None else last_year
    orders = t.wood_orders.where(in_range("ordered_ts", dt.date(year, 1, 1), dt.date(last + 1, 1, 1)))
    lines = with_orders(t.order_contents.select("order_id", "good_id", "quantity"),
                        t.broadcast(orders, "wood_orders"))
    return _size_totals(t, lines, [])


def ranked_sizes(t: SalesTables, year: int = 2018) -> DataFrame:
    """Every (length, diameter) total of the year, ranked within its length."""
    ranked = rank_within(unit_totals_by_size(t, year), ["length"], _rank_order())
    return ranked.select("length", "diameter", "n_items", F.col("rk").cast("int"))


def best_diameter(t: SalesTables, year: int = 2018) -> DataFrame:
    """The report: one row per length, ``type`` like '11 m 35 cm' and its units,
    ordered by length (NULL last). Two lengths may share a label."""
    best = ranked_sizes(t, year).where(F.col("rk") == 1)
    return (best.orderBy(F.col("length").asc_nulls_last())
            .select(size_label(F.col("length"), F.col("diameter")).alias("type"), "n_items"))


def best_diameter_over_years(t: SalesTables, first_year: int = 2017,
                             last_year: int = 2018) -> DataFrame:
    """The report with units summed over several calendar years."""
    ranked = rank_within(unit_totals_by_size(t, first_year, last_year), ["length"], _rank_order())
    return (ranked.where(F.col("rk") == 1).orderBy(F.col("length").asc_nulls_last())
            .select(size_label(F.col("length"), F.col("diameter")).alias("type"), "n_items"))


def best_diameter_with_ordinal(t: SalesTables, year: int = 2018) -> DataFrame:
    """The report with ``row_no`` 0..n-1 in report order, as published tables show it."""
    best = ranked_sizes(t, year).where(F.col("rk") == 1)
    numbered = row_ordinal(best, [F.col("length").asc_nulls_last()])
    return (numbered.orderBy("row_no")
            .select("row_no", size_label(F.col("length"), F.col("diameter")).alias("type"),
                    "n_items"))


def best_diameter_every_year(t: SalesTables) -> DataFrame:
    """The report for every calendar year with sales, in one pass over the lines."""
    orders = t.wood_orders.where(F.col("ordered_ts").isNotNull()).withColumn(
        "year", order_year("ordered_ts"))
    lines = with_orders(t.order_contents.select("order_id", "good_id", "quantity"), orders, "year")
    ranked = rank_within(_size_totals(t, lines, ["year"]), ["year", "length"], _rank_order())
    return (ranked.where(F.col("rk") == 1)
            .select(F.col("year").cast("int"), F.col("length").alias("length_m"),
                    F.col("diameter").alias("diameter_cm"), "n_items",
                    size_label(F.col("length"), F.col("diameter")).alias("type")))


# The report as SQL over the six tables (year 2018), for checking the plan.
BEST_DIAMETER_SQL = """
WITH totals AS (
  SELECT g.length_m AS length, g.diameter_cm AS diameter,
         CAST(SUM(oc.quantity) AS BIGINT) AS n_items
  FROM wood_orders o
  JOIN order_contents oc ON oc.order_id = o.id
  JOIN goods g ON g.id = oc.good_id
  WHERE o.ordered_ts >= TIMESTAMP '2018-01-01 00:00:00'
    AND o.ordered_ts < TIMESTAMP '2019-01-01 00:00:00'
  GROUP BY g.length_m, g.diameter_cm
), ranked AS (
  SELECT length, diameter, n_items,
         ROW_NUMBER() OVER (PARTITION BY length
                            ORDER BY n_items DESC NULLS FIRST, diameter ASC NULLS LAST) AS rk
  FROM totals
)
SELECT concat(CAST(ROUND(length) AS INTEGER), ' m ', diameter, ' cm') AS type, n_items
FROM ranked WHERE rk = 1
ORDER BY length ASC NULLS LAST
"""

# The report over 2017 and 2018 together.
BEST_DIAMETER_OVER_YEARS_SQL = BEST_DIAMETER_SQL.replace(
    "o.ordered_ts >= TIMESTAMP '2018-01-01 00:00:00'", "o.ordered_ts >= TIMESTAMP '2017-01-01 00:00:00'")

# Per-size totals of 2018 with their rank inside the length.
RANKED_SIZES_SQL = """
WITH totals AS (
  SELECT g.length_m AS length, g.diameter_cm AS diameter,
         CAST(SUM(oc.quantity) AS BIGINT) AS n_items
  FROM wood_orders o
  JOIN order_contents oc ON oc.order_id = o.id
  JOIN goods g ON g.id = oc.good_id
  WHERE o.ordered_ts >= TIMESTAMP '2018-01-01 00:00:00'
    AND o.ordered_ts < TIMESTAMP '2019-01-01 00:00:00'
  GROUP BY g.length_m, g.diameter_cm
)
SELECT length, diameter, n_items,
       CAST(ROW_NUMBER() OVER (PARTITION BY length
                               ORDER BY n_items DESC NULLS FIRST, diameter ASC NULLS LAST)
            AS INTEGER) AS rk
FROM totals
"""

# The 2018 report numbered from zero in report order.
BEST_DIAMETER_ORDINAL_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY length ASC NULLS LAST) - 1 AS INTEGER) AS row_no,
       type, n_items
FROM (
  SELECT length, concat(CAST(ROUND(length) AS INTEGER), ' m ', diameter, ' cm') AS type, n_items
  FROM (""" + RANKED_SIZES_SQL + """) r WHERE rk = 1
) b
ORDER BY row_no
"""

# The report for every year with sales.
BEST_DIAMETER_EVERY_YEAR_SQL = """
WITH totals AS (
  SELECT CAST(year(o.ordered_ts) AS INTEGER) AS year, g.length_m, g.diameter_cm,
         CAST(SUM(oc.quantity) AS BIGINT) AS n_items
  FROM wood_orders o
  JOIN order_contents oc ON oc.order_id = o.id
  JOIN goods g ON g.id = oc.good_id
  WHERE o.ordered_ts IS NOT NULL
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year, length_m
                               ORDER BY n_items DESC NULLS FIRST, diameter_cm ASC NULLS LAST) AS rk
  FROM totals
)
SELECT year, length_m, diameter_cm, n_items,
       concat(CAST(ROUND(length_m) AS INTEGER), ' m ', diameter_cm, ' cm') AS type
FROM ranked WHERE rk = 1
"""
