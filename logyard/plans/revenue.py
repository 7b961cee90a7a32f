"""Line pricing and revenue rollups that are not tied to the report filters.

A line is priced by every price row of its product whose start lies in the
calendar year of the order (``price_pairs``). Rollups sum units per
(product, year, ...) first and price the sums, which is exact because every
line of such a group matches the same price rows; this keeps the price join
on pre-aggregated rows instead of on every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logyard.functions import line_revenue, money_sum, order_year
from logyard.operators.joins import price_pairs, with_orders
from logyard.sources.tables import SalesTables


def priced_lines(t: SalesTables) -> DataFrame:
    """Every (line, same-year price) pair with the line, its order time, and
    the price row's start and price."""
    lines = with_orders(t.order_contents.select("order_id", "good_id", "quantity"),
                        t.wood_orders, "ordered_ts")
    pairs = price_pairs(lines, t.broadcast(t.prices, "prices"), keep_date_start=True)
    return pairs.select("order_id", "good_id", "quantity", "ordered_ts", "date_start", "price")


def line_revenues(t: SalesTables) -> DataFrame:
    """Revenue of each line at each price of its product for the order's year."""
    pairs = priced_lines(t)
    return pairs.select("order_id", "good_id",
                        line_revenue(F.col("quantity"), F.col("price")).alias("rev"))


def _priced_unit_sums(t: SalesTables, keys: list[str], order_cols: list[str]) -> DataFrame:
    lines = with_orders(t.order_contents.select("order_id", "good_id", "quantity"),
                        t.wood_orders, "ordered_ts", *order_cols)
    units = (lines.groupBy("good_id", *keys, order_year("ordered_ts").alias("year"))
             .agg(F.sum("quantity").alias("units")))
    prices = t.broadcast(t.prices.select("good_id", order_year("date_start").alias("year"),
                                         "price"), "prices")
    return units.join(prices, ["good_id", "year"]).withColumn(
        "rev", F.col("units").cast("decimal(20,0)") * F.col("price"))


def revenue_by_good_and_year(t: SalesTables) -> DataFrame:
    """Exact revenue per (year, product) over every priced line."""
    priced = _priced_unit_sums(t, [], [])
    return (priced.groupBy(F.col("year").cast("int").alias("year"), "good_id")
            .agg(money_sum(F.col("rev")).alias("revenue")))


def revenue_by_buyer_and_year(t: SalesTables) -> DataFrame:
    """Exact revenue per (registered buyer, year); unknown buyers are left out.

    All prices of a product's year apply to a line, so each line meets their sum, one
    broadcast row, and lines are grouped once, by buyer and year. The buyer check is a
    semi join on the aggregated rows, so the large buyer never meets the buyers table
    more than once per year.
    """
    lines = with_orders(t.order_contents.select("order_id", "good_id", "quantity"),
                        t.wood_orders, "ordered_ts", "client_id")
    year_prices = t.prices.groupBy("good_id", order_year("date_start").alias("year")).agg(F.sum("price").alias("price"))
    priced = lines.withColumn("year", order_year("ordered_ts")).join(
        t.broadcast(year_prices, "prices"), ["good_id", "year"])
    per_buyer = priced.groupBy("client_id", F.col("year").cast("int").alias("year")).agg(
        money_sum(F.col("quantity").cast("decimal(10,0)") * F.col("price")).alias("revenue"))
    return per_buyer.join(t.buyers.select(F.col("id").alias("client_id")), "client_id",
                          "left_semi")


def top_goods_by_revenue(t: SalesTables, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest all-time revenue (ties by smaller id),
    ranked 1..k. Products with no priced line or NULL revenue are left out."""
    per_good = (revenue_by_good_and_year(t).groupBy("good_id")
                .agg(money_sum(F.col("revenue")).alias("revenue"))
                .where(F.col("revenue").isNotNull()))
    top = per_good.orderBy(F.col("revenue").desc(), F.col("good_id").asc()).limit(k)
    w = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("good_id").asc()))
    return top.select(w.cast("int").alias("rank"), "good_id", "revenue")


# Every (line, same-year price) pair.
PRICED_LINES_SQL = """
SELECT oc.order_id, oc.good_id, oc.quantity, o.ordered_ts, p.date_start, p.price
FROM wood_orders o
JOIN order_contents oc ON oc.order_id = o.id
JOIN prices p ON p.good_id = oc.good_id AND year(p.date_start) = year(o.ordered_ts)
"""

# Revenue of each pair.
LINE_REVENUES_SQL = """
SELECT oc.order_id, oc.good_id,
       CAST(CAST(oc.quantity AS DECIMAL(10,0)) * p.price AS DECIMAL(23,2)) AS rev
FROM wood_orders o
JOIN order_contents oc ON oc.order_id = o.id
JOIN prices p ON p.good_id = oc.good_id AND year(p.date_start) = year(o.ordered_ts)
"""

# Revenue per year and product.
REVENUE_BY_GOOD_AND_YEAR_SQL = """
SELECT CAST(year(o.ordered_ts) AS INTEGER) AS year, oc.good_id,
       CAST(SUM(CAST(oc.quantity AS DECIMAL(10,0)) * p.price) AS DECIMAL(38,2)) AS revenue
FROM wood_orders o
JOIN order_contents oc ON oc.order_id = o.id
JOIN prices p ON p.good_id = oc.good_id AND year(p.date_start) = year(o.ordered_ts)
GROUP BY 1, 2
"""

# Revenue per registered buyer and year.
REVENUE_BY_BUYER_AND_YEAR_SQL = """
SELECT o.client_id, CAST(year(o.ordered_ts) AS INTEGER) AS year,
       CAST(SUM(CAST(oc.quantity AS DECIMAL(10,0)) * p.price) AS DECIMAL(38,2)) AS revenue
FROM wood_orders o
JOIN order_contents oc ON oc.order_id = o.id
JOIN prices p ON p.good_id = oc.good_id AND year(p.date_start) = year(o.ordered_ts)
WHERE o.client_id IN (SELECT id FROM buyers)
GROUP BY 1, 2
"""

# The ten products with the highest revenue.
TOP_GOODS_BY_REVENUE_SQL = """
WITH g AS (
  SELECT oc.good_id,
         CAST(SUM(CAST(oc.quantity AS DECIMAL(10,0)) * p.price) AS DECIMAL(38,2)) AS revenue
  FROM wood_orders o
  JOIN order_contents oc ON oc.order_id = o.id
  JOIN prices p ON p.good_id = oc.good_id AND year(p.date_start) = year(o.ordered_ts)
  GROUP BY 1
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, good_id) AS INTEGER) AS rank,
       good_id, revenue
FROM g WHERE revenue IS NOT NULL
ORDER BY rank LIMIT 10
"""
