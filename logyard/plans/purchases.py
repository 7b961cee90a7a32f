"""Order values, returning buyers, and products bought together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logyard.functions import line_revenue, money_sum
from logyard.functions.dates import date_literal, month_start, order_date
from logyard.operators.windows import share_scores
from logyard.sources.interim import stored
from logyard.sources.tables import SalesTables

#: The date of orders whose time was never set.
UNSET_DATE = dt.date(1970, 1, 1)


def price_periods(prices: DataFrame) -> DataFrame:
    """Each product's prices with the days they hold: from ``date_start`` up to
    ``date_end`` (exclusive, NULL for the latest). NULL prices are passed over,
    and of several prices that start on one day the largest holds."""
    daily = prices.where(F.col("price").isNotNull()).groupBy("good_id", "date_start").agg(
        F.max("price").alias("price"))
    following = F.lead("date_start").over(Window.partitionBy("good_id").orderBy("date_start"))
    return daily.withColumn("date_end", following)


def order_values(t: SalesTables) -> DataFrame:
    """Per order its lines, those without a price in force on its day, and the
    exact total of the others; orders without lines are kept.

    Lines meet their order in the one shuffle that the totals need too. Price
    periods of a product don't overlap, so a line has one price at most.
    """
    lines = t.order_contents.select("order_id", "good_id", "quantity", F.lit(1).alias("line"))
    orders = t.wood_orders.select(F.col("id").alias("order_id"), order_date("ordered_ts").alias("day"))
    periods = t.broadcast(price_periods(t.prices), "prices").withColumnRenamed("good_id", "priced_id")
    in_force = (F.col("good_id") == F.col("priced_id")) & (F.col("day") >= F.col("date_start")) & (
        F.col("date_end").isNull() | (F.col("day") < F.col("date_end")))
    priced = orders.join(lines, "order_id", "left").join(periods, in_force, "left")
    return priced.groupBy(F.col("order_id").alias("id")).agg(
        F.count("line").alias("n_lines"),
        F.count(F.when(F.col("price").isNull(), F.col("line"))).alias("n_unpriced"),
        money_sum(line_revenue(F.col("quantity"), F.col("price"))).alias("total"))


def buyer_scores(t: SalesTables) -> DataFrame:
    """Per buyer with dated orders the day of the last one, their number and what they come
    to, each with a score from 1 to 5 (latest, most, largest) by its place among all buyers."""
    orders = t.wood_orders.where(F.col("client_id").isNotNull()
                                 & (order_date("ordered_ts") != date_literal(UNSET_DATE)))
    buyers = orders.select("id", "client_id", order_date("ordered_ts").alias("day")).join(
        order_values(t).select("id", "total"), "id").groupBy("client_id").agg(
        F.max("day").alias("recency"), F.count("*").alias("frequency"), money_sum(F.col("total")).alias("spend"))
    # Three steps read this table.
    scored = stored(buyers, "buyer-orders")
    for column in ("recency", "frequency", "spend"):
        scored = share_scores(scored, column)
    return scored.select("client_id", F.col("recency").alias("last_order"), F.col("frequency").alias("n_orders"),
                         "spend", "recency_score", "frequency_score", "spend_score")


def buyer_retention(t: SalesTables) -> DataFrame:
    """Per month of first orders (``cohort``) and later month, how many of its
    buyers ordered again, of how many.

    A buyer's orders shrink to a set of months before the shuffle, so a buyer
    with very many orders costs no more than others.
    """
    dated = t.wood_orders.where(F.col("client_id").isNotNull() & F.col("ordered_ts").isNotNull()
                                & (order_date("ordered_ts") != date_literal(UNSET_DATE)))
    months = dated.groupBy("client_id").agg(F.collect_set(month_start("ordered_ts")).alias("months"))
    active = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    since = 12 * (F.year("month") - F.year("first")) + F.month("month") - F.month("first")
    counted = active.groupBy("first", since.cast("int").alias("months_since")).agg(
        F.count("*").alias("n_buyers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_buyers"))).over(Window.partitionBy("first"))
    return counted.withColumn("cohort_size", size).select(
        F.date_format("first", "yyyy-MM").alias("cohort"), "months_since", "n_buyers", "cohort_size",
        (F.col("n_buyers") / F.col("cohort_size")).alias("share"))


def goods_bought_together(t: SalesTables) -> DataFrame:
    """Pairs of products that share orders, with how many they share and how many
    times more that is than if they were bought independently (``lift``).

    Pairs are made row by row from an order's set of products and counted before
    they are shuffled. Lines are spread by order first, since a task makes several
    pairs from each line and counts them in memory.
    """
    lines = t.lookup_join(t.order_contents.select("order_id", "good_id"),
                          t.goods.select(F.col("id").alias("good_id")), "good_id", "left_semi", "goods")
    orders = t.wood_orders.select(F.col("id").alias("order_id"))
    baskets = t.spread(lines, "order_id").join(orders, "order_id").groupBy("order_id").agg(
        F.collect_set("good_id").alias("goods"))
    holding = baskets.select(F.explode("goods").alias("good")).groupBy("good").agg(F.count("*").alias("n"))
    pairs = baskets.select("goods", F.explode("goods").alias("good_a")).select(
        "good_a", F.explode(F.filter("goods", lambda good: good > F.col("good_a"))).alias("good_b")) \
        .groupBy("good_a", "good_b").agg(F.count("*").alias("n_orders"))
    n_baskets = baskets.agg(F.count("*").cast("double").alias("n")).scalar()
    counts = [t.broadcast(holding.withColumnsRenamed({"good": f"good_{x}", "n": f"n_{x}"}), "goods") for x in "ab"]
    return pairs.join(counts[0], "good_a").join(counts[1], "good_b").select(
        "good_a", "good_b", "n_orders",
        (F.col("n_orders") * n_baskets / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


# Each order's value at the latest price on or before its day.
ORDER_VALUES_SQL = """
WITH daily AS (
  SELECT good_id, date_start, MAX(price) AS price FROM prices WHERE price IS NOT NULL GROUP BY ALL
), lines AS (
  SELECT o.id, oc.order_id, oc.good_id, oc.quantity, CAST(o.ordered_ts AS DATE) AS day
  FROM wood_orders o LEFT JOIN order_contents oc ON oc.order_id = o.id
)
SELECT l.id, COUNT(l.order_id) AS n_lines, COUNT(l.order_id) FILTER (d.price IS NULL) AS n_unpriced,
       CAST(SUM(CAST(l.quantity AS DECIMAL(10,0)) * d.price) AS DECIMAL(38,2)) AS total
FROM lines l ASOF LEFT JOIN daily d ON l.good_id = d.good_id AND l.day >= d.date_start
GROUP BY l.id
"""

# Buyers active again, per month of first order and months since.
BUYER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT client_id, date_trunc('month', ordered_ts) AS month FROM wood_orders
  WHERE client_id IS NOT NULL AND CAST(ordered_ts AS DATE) <> DATE '1970-01-01'
), cohorts AS (SELECT client_id, MIN(month) AS first FROM active GROUP BY client_id),
sizes AS (SELECT first, COUNT(*) AS cohort_size FROM cohorts GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(date_diff('month', first, month) AS INTEGER) AS months_since,
       COUNT(*) AS n_buyers, cohort_size, COUNT(*) / cohort_size AS share
FROM active JOIN cohorts USING (client_id) JOIN sizes USING (first)
GROUP BY first, month, cohort_size
"""

# Product pairs by shared orders.
GOODS_BOUGHT_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT order_id, good_id FROM order_contents
  WHERE order_id IN (SELECT id FROM wood_orders) AND good_id IN (SELECT id FROM goods)
), n AS (SELECT good_id, COUNT(*) AS n FROM held GROUP BY good_id),
pairs AS (
  SELECT a.good_id AS good_a, b.good_id AS good_b, COUNT(*) AS n_orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.good_id < b.good_id GROUP BY ALL
)
SELECT good_a, good_b, n_orders,
       n_orders * (SELECT CAST(COUNT(DISTINCT order_id) AS DOUBLE) FROM held) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN n x ON x.good_id = good_a JOIN n y ON y.good_id = good_b
"""

# Every buyer's last order, orders and spend, scored by the share of buyers below.
BUYER_SCORES_SQL = """
WITH sums AS (
  SELECT client_id, CAST(MAX(ordered_ts) AS DATE) AS last_order, COUNT(*) AS n_orders,
         CAST(SUM(total) AS DECIMAL(38,2)) AS spend
  FROM wood_orders JOIN (""" + ORDER_VALUES_SQL + """) worth USING (id)
  WHERE client_id IS NOT NULL AND CAST(ordered_ts AS DATE) <> DATE '1970-01-01'
  GROUP BY client_id
)
SELECT *, CAST(1 + 5 * (RANK() OVER (ORDER BY last_order) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY n_orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY spend NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS spend_score
FROM sums
"""
