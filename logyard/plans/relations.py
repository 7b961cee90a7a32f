"""The base relations the reports are built from, each usable on its own:
filtered and projected tables, joined lines, per-key unit sums, rankings and
scalar columns over every order or product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logyard.functions import (in_year, month_label, month_start, order_date, order_year,
                               round_half_up_int, size_label, week_start, with_default)
from logyard.operators.aggregates import zero_filled
from logyard.operators.joins import (goods_of_known_type, hot_key_split_join, with_client_type,
                                     with_orders)
from logyard.operators.windows import first_per_group, lag_delta, rank_within
from logyard.sources.tables import SalesTables

LINE_COLS = ("order_id", "good_id", "quantity")


def _lines(t: SalesTables) -> DataFrame:
    return t.order_contents.select(*LINE_COLS)


# --- filters -----------------------------------------------------------------

def orders_in_year(t: SalesTables, year: int = 2018) -> DataFrame:
    """Orders placed in the calendar year (a range on the time, pushed to the scan)."""
    return t.wood_orders.where(in_year("ordered_ts", year)).select("id", "client_id", "ordered_ts")


def ship_or_house_grade(t: SalesTables) -> DataFrame:
    """Materials fit for ships or houses; NULL OR false does not pass."""
    return t.wood_types.where(F.col("for_ships") | F.col("for_houses")).select(
        "id", "name", "for_ships", "for_houses")


def goods_longer_than(t: SalesTables, length_over=10) -> DataFrame:
    """Products strictly longer than ``length_over``, compared as exact decimals."""
    return t.goods.where(F.col("length_m") > F.lit(length_over)).select("id", "length_m")


# --- joins -------------------------------------------------------------------

def lines_with_orders(t: SalesTables) -> DataFrame:
    """Each line with its order's buyer and time; lines of deleted orders drop out."""
    return with_orders(_lines(t), t.wood_orders, "client_id", "ordered_ts")


def lines_with_goods_and_types(t: SalesTables) -> DataFrame:
    """Each line with product and material attributes; unknown ids drop the line."""
    typed = goods_of_known_type(t.goods, t.wood_types, "for_ships", "for_houses").select(
        F.col("id").alias("good_id"), "length_m", "diameter_cm", "wood_type_id",
        "for_ships", "for_houses")
    return t.lookup_join(_lines(t), typed, "good_id", "inner", "goods", "wood_types").select(
        *LINE_COLS, "length_m", "diameter_cm", "wood_type_id", "for_ships", "for_houses")


def lines_with_known_keys(t: SalesTables) -> DataFrame:
    """Lines whose order, product and product's material all exist."""
    typed = goods_of_known_type(t.goods, t.wood_types).select(F.col("id").alias("good_id"))
    known_goods = t.lookup_join(_lines(t), typed, "good_id", "left_semi", "goods", "wood_types")
    return known_goods.join(t.wood_orders.select(F.col("id").alias("order_id")), "order_id",
                            "left_semi").select(*LINE_COLS)


def orders_with_client_type(t: SalesTables) -> DataFrame:
    """Every order with its buyer's stored client type (NULL when unknown)."""
    orders = t.wood_orders.select("id", "client_id")
    if t.is_small("buyers"):
        return with_client_type(orders, F.broadcast(t.buyers)).select("id", "client_id", "client_type")
    buyers = t.buyers.select(F.col("id").alias("client_id"), "client_type")
    return hot_key_split_join(orders, buyers, "client_id", "left").select(
        "id", "client_id", "client_type")


# --- aggregates and rankings -------------------------------------------------

def units_by_size(t: SalesTables) -> DataFrame:
    """All-time units per (length, diameter) of lines with a known order and product."""
    lines = _lines(t).join(t.wood_orders.select(F.col("id").alias("order_id")), "order_id",
                           "left_semi")
    per_good = lines.groupBy("good_id").agg(F.sum("quantity").alias("n"))
    goods = t.broadcast(t.goods.select(F.col("id").alias("good_id"), "length_m", "diameter_cm"),
                        "goods")
    return (per_good.join(goods, "good_id")
            .groupBy(F.col("length_m").alias("length"), F.col("diameter_cm").alias("diameter"))
            .agg(F.sum("n").cast("bigint").alias("n_items")))


def units_by_wood_type(t: SalesTables) -> DataFrame:
    """All-time units per material, 0 for materials without sales (orders not consulted)."""
    per_good = _lines(t).groupBy("good_id").agg(F.sum("quantity").alias("n"))
    goods = t.broadcast(t.goods.select(F.col("id").alias("good_id"), "wood_type_id"), "goods")
    per_type = (per_good.join(goods, "good_id").groupBy("wood_type_id")
                .agg(F.sum("n").alias("n_items")))
    return (t.wood_types.select(F.col("id").alias("wood_type_id"), "name")
            .join(per_type, "wood_type_id", "left")
            .select("wood_type_id", "name", zero_filled("n_items")))


def goods_ranked_in_type(t: SalesTables) -> DataFrame:
    """Products ranked within their material by all-time units (NULL first,
    then smaller id)."""
    per_good = _lines(t).groupBy("good_id").agg(F.sum("quantity").cast("bigint").alias("n_items"))
    goods = t.broadcast(t.goods.select(F.col("id").alias("good_id"), "wood_type_id"), "goods")
    ranked = rank_within(per_good.join(goods, "good_id"), ["wood_type_id"],
                         [F.col("n_items").desc_nulls_first(), F.col("good_id").asc()])
    return ranked.select("wood_type_id", "good_id", "n_items", F.col("rk").cast("int"))


def monthly_units_with_delta(t: SalesTables) -> DataFrame:
    """Units per month with sales and the change from the previous listed month."""
    lines = with_orders(_lines(t), t.wood_orders.where(F.col("ordered_ts").isNotNull()),
                        "ordered_ts")
    monthly = (lines.groupBy(month_label("ordered_ts").alias("month"))
               .agg(F.sum("quantity").cast("bigint").alias("n_items")))
    return lag_delta(monthly, "month", "n_items").orderBy("month")


def largest_order_per_buyer(t: SalesTables) -> DataFrame:
    """Each buyer's single largest order by units (NULL largest, then smaller id).

    Lines meet their order's other lines in a shuffle on ``order_id``, spread so that
    no task holds more orders as the tables grow; the pick per buyer is
    an aggregate with map-side combining, so the buyer holding a third of all
    orders is reduced inside every task instead of landing on one.
    """
    per_order = t.spread(_lines(t), "order_id").groupBy("order_id").agg(F.sum("quantity").cast("bigint").alias("n_items"))
    orders = t.wood_orders.where(F.col("client_id").isNotNull()).select(
        F.col("id").alias("order_id"), "client_id")
    joined = per_order.join(orders, "order_id")
    return first_per_group(joined, ["client_id"],
                           [("n_items", True, True), ("order_id", False, False)],
                           ["order_id", "n_items"])


# --- sorts -------------------------------------------------------------------

def catalogue_by_size(t: SalesTables) -> DataFrame:
    """The catalogue by length, then diameter (NULLs last), then id."""
    return t.goods.select("id", "length_m", "diameter_cm").orderBy(
        F.col("length_m").asc_nulls_last(), F.col("diameter_cm").asc_nulls_last(),
        F.col("id").asc())


def monthly_units_by_wood_type(t: SalesTables) -> DataFrame:
    """Units per (month, material), months ascending, best-selling material
    first within a month (NULL first), then material id (NULL last)."""
    lines = with_orders(_lines(t), t.wood_orders.where(F.col("ordered_ts").isNotNull()),
                        "ordered_ts")
    per_good = (lines.groupBy("good_id", month_label("ordered_ts").alias("month"))
                .agg(F.sum("quantity").alias("n")))
    goods = t.broadcast(t.goods.select(F.col("id").alias("good_id"), "wood_type_id"), "goods")
    per_type = (per_good.join(goods, "good_id").groupBy("month", "wood_type_id")
                .agg(F.sum("n").cast("bigint").alias("n_items")))
    return per_type.orderBy(F.col("month").asc(), F.col("n_items").desc_nulls_first(),
                            F.col("wood_type_id").asc_nulls_last())


# --- projections and scalar columns -----------------------------------------

def catalogue_columns(t: SalesTables) -> DataFrame:
    """Catalogue columns under the names the reports use."""
    return t.goods.select(F.col("id").alias("good_id"), F.col("length_m").alias("length"),
                          F.col("diameter_cm").alias("diameter"), "wood_type_id")


def order_years(t: SalesTables) -> DataFrame:
    """Calendar year of every order."""
    return t.wood_orders.select("id", order_year("ordered_ts").alias("year"))


def order_weeks(t: SalesTables) -> DataFrame:
    """Monday of the week of every order."""
    return t.wood_orders.select("id", week_start("ordered_ts").alias("week"))


def order_month_starts(t: SalesTables) -> DataFrame:
    """First day of the month of every order."""
    return t.wood_orders.select("id", month_start("ordered_ts").alias("month_start"))


def order_month_labels(t: SalesTables) -> DataFrame:
    """'yyyy-MM' label of every order."""
    return t.wood_orders.select("id", month_label("ordered_ts").alias("month"))


def order_dates(t: SalesTables) -> DataFrame:
    """Calendar date of every order, the time of day dropped."""
    return t.wood_orders.select("id", order_date("ordered_ts").alias("order_date"))


def goods_whole_lengths(t: SalesTables) -> DataFrame:
    """Every product's length rounded half away from zero."""
    return t.goods.select("id", round_half_up_int(F.col("length_m")).alias("length_int"))


def goods_size_labels(t: SalesTables) -> DataFrame:
    """Every product's size label, such as '11 m 35 cm'."""
    return t.goods.select("id", size_label(F.col("length_m"), F.col("diameter_cm")).alias("label"))


def orders_client_type_or_default(t: SalesTables, default_type: str = "retail") -> DataFrame:
    """Every order's stored client type, or ``default_type`` when missing."""
    return orders_with_client_type(t).select(
        "id", with_default(F.col("client_type"), default_type).alias("client_type"))


# SQL statements of the relations above, over the six tables.
ORDERS_IN_YEAR_SQL = """
SELECT id, client_id, ordered_ts FROM wood_orders
WHERE ordered_ts >= TIMESTAMP '2018-01-01 00:00:00' AND ordered_ts < TIMESTAMP '2019-01-01 00:00:00'
"""
SHIP_OR_HOUSE_GRADE_SQL = """
SELECT id, name, for_ships, for_houses FROM wood_types WHERE for_ships OR for_houses
"""
GOODS_LONGER_THAN_SQL = "SELECT id, length_m FROM goods WHERE length_m > 10"
LINES_WITH_ORDERS_SQL = """
SELECT oc.order_id, oc.good_id, oc.quantity, o.client_id, o.ordered_ts
FROM order_contents oc JOIN wood_orders o ON o.id = oc.order_id
"""
LINES_WITH_GOODS_AND_TYPES_SQL = """
SELECT oc.order_id, oc.good_id, oc.quantity, g.length_m, g.diameter_cm, g.wood_type_id,
       wt.for_ships, wt.for_houses
FROM order_contents oc JOIN goods g ON g.id = oc.good_id JOIN wood_types wt ON wt.id = g.wood_type_id
"""
LINES_WITH_KNOWN_KEYS_SQL = """
SELECT oc.order_id, oc.good_id, oc.quantity FROM order_contents oc
WHERE oc.order_id IN (SELECT id FROM wood_orders)
  AND oc.good_id IN (SELECT g.id FROM goods g JOIN wood_types wt ON wt.id = g.wood_type_id)
"""
ORDERS_WITH_CLIENT_TYPE_SQL = """
SELECT o.id, o.client_id, b.client_type FROM wood_orders o LEFT JOIN buyers b ON b.id = o.client_id
"""
UNITS_BY_SIZE_SQL = """
SELECT g.length_m AS length, g.diameter_cm AS diameter, CAST(SUM(oc.quantity) AS BIGINT) AS n_items
FROM order_contents oc JOIN wood_orders o ON o.id = oc.order_id JOIN goods g ON g.id = oc.good_id
GROUP BY 1, 2
"""
UNITS_BY_WOOD_TYPE_SQL = """
SELECT wt.id AS wood_type_id, wt.name, CAST(COALESCE(SUM(oc.quantity), 0) AS BIGINT) AS n_items
FROM wood_types wt
LEFT JOIN goods g ON g.wood_type_id = wt.id
LEFT JOIN order_contents oc ON oc.good_id = g.id
GROUP BY 1, 2
"""
GOODS_RANKED_IN_TYPE_SQL = """
WITH n AS (
  SELECT oc.good_id, CAST(SUM(oc.quantity) AS BIGINT) AS n_items
  FROM order_contents oc GROUP BY 1
)
SELECT g.wood_type_id, n.good_id, n.n_items,
       CAST(ROW_NUMBER() OVER (PARTITION BY g.wood_type_id
                               ORDER BY n.n_items DESC NULLS FIRST, n.good_id) AS INTEGER) AS rk
FROM n JOIN goods g ON g.id = n.good_id
"""
MONTHLY_UNITS_WITH_DELTA_SQL = """
WITH m AS (
  SELECT strftime(o.ordered_ts, '%Y-%m') AS month, CAST(SUM(oc.quantity) AS BIGINT) AS n_items
  FROM order_contents oc JOIN wood_orders o ON o.id = oc.order_id
  WHERE o.ordered_ts IS NOT NULL GROUP BY 1
)
SELECT month, n_items, n_items - LAG(n_items) OVER (ORDER BY month) AS delta FROM m ORDER BY month
"""
LARGEST_ORDER_PER_BUYER_SQL = """
WITH per_order AS (
  SELECT o.client_id, oc.order_id, CAST(SUM(oc.quantity) AS BIGINT) AS n_items
  FROM order_contents oc JOIN wood_orders o ON o.id = oc.order_id
  WHERE o.client_id IS NOT NULL GROUP BY 1, 2
)
SELECT client_id, order_id, n_items FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY client_id
                               ORDER BY n_items DESC NULLS FIRST, order_id) AS rk
  FROM per_order) r
WHERE rk = 1
"""
CATALOGUE_BY_SIZE_SQL = """
SELECT id, length_m, diameter_cm FROM goods
ORDER BY length_m ASC NULLS LAST, diameter_cm ASC NULLS LAST, id
"""
MONTHLY_UNITS_BY_WOOD_TYPE_SQL = """
SELECT strftime(o.ordered_ts, '%Y-%m') AS month, g.wood_type_id,
       CAST(SUM(oc.quantity) AS BIGINT) AS n_items
FROM order_contents oc JOIN wood_orders o ON o.id = oc.order_id JOIN goods g ON g.id = oc.good_id
WHERE o.ordered_ts IS NOT NULL
GROUP BY 1, 2
ORDER BY month, n_items DESC NULLS FIRST, wood_type_id ASC NULLS LAST
"""
CATALOGUE_COLUMNS_SQL = """
SELECT id AS good_id, length_m AS length, diameter_cm AS diameter, wood_type_id FROM goods
"""
ORDER_YEARS_SQL = "SELECT id, CAST(year(ordered_ts) AS INTEGER) AS year FROM wood_orders"
ORDER_WEEKS_SQL = "SELECT id, CAST(date_trunc('week', ordered_ts) AS DATE) AS week FROM wood_orders"
ORDER_MONTH_STARTS_SQL = """
SELECT id, CAST(date_trunc('month', ordered_ts) AS DATE) AS month_start FROM wood_orders
"""
ORDER_MONTH_LABELS_SQL = "SELECT id, strftime(ordered_ts, '%Y-%m') AS month FROM wood_orders"
ORDER_DATES_SQL = "SELECT id, CAST(ordered_ts AS DATE) AS order_date FROM wood_orders"
GOODS_WHOLE_LENGTHS_SQL = "SELECT id, CAST(ROUND(length_m) AS INTEGER) AS length_int FROM goods"
GOODS_SIZE_LABELS_SQL = """
SELECT id, concat(CAST(ROUND(length_m) AS INTEGER), ' m ', diameter_cm, ' cm') AS label FROM goods
"""
ORDERS_CLIENT_TYPE_OR_DEFAULT_SQL = """
SELECT o.id, COALESCE(b.client_type, 'retail') AS client_type
FROM wood_orders o LEFT JOIN buyers b ON b.id = o.client_id
"""
