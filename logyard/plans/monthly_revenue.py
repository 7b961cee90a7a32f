"""Monthly revenue by client type, and the reports derived from it.

Plan of the report (the flagship):

1. Products longer than the threshold whose material is fit for ships or
   houses: the catalogue joined to the materials and broadcast (checked size).
2. Lines of those products (broadcast hash join, a filter on the fact scan),
   then their orders: the one shuffle join of two large tables, on a key that
   is unique on the orders side.
3. Units summed per (product, buyer, year, month) with a map-side partial
   aggregate: the hot product and the large shipyard are combined inside each
   task before any shuffle.
4. Those sums meet the prices of the same product and year (broadcast), and
   revenue is quantity x price in exact decimals. Pricing summed units is
   exact: every line of a group matches the same price rows.
5. Revenue per (buyer, month) meets the buyers table: the large buyer is now
   one row per month, so this join is neither skewed nor large.
6. Client type with its default, final sum per (month, client type), sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logyard.functions import (MONEY, line_revenue, month_label, month_start, money_sum,
                               order_year, with_default)
from logyard.functions.text import folded
from logyard.operators.joins import (goods_of_known_type, hot_key_split_join, price_pairs,
                                     with_orders)
from logyard.operators.reshape import pivot_series
from logyard.operators.windows import running_total
from logyard.sources.tables import SalesTables

DEFAULT_CLIENT_TYPE = "retail"
CLIENT_TYPES = ("retail", "shipyards", "traders")

# Report order: month, then revenue descending with NULL first, then client type.
def report_order() -> list:
    """Month, then revenue descending with NULL first, then client type."""
    return [F.col("month").asc_nulls_last(), F.col("revenue").desc_nulls_first(),
            F.col("client_type").asc_nulls_last()]


def _kept_goods(t: SalesTables, length_over, *extra: str) -> DataFrame:
    """Products longer than ``length_over`` whose material is fit for ships or houses."""
    goods = t.goods.where(F.col("length_m") > F.lit(length_over))
    typed = goods_of_known_type(goods, t.wood_types, "for_ships", "for_houses")
    kept = typed.where(F.col("for_ships") | F.col("for_houses"))
    return kept.select(F.col("id").alias("good_id"), *extra)


def priced_units(t: SalesTables, length_over, orders: DataFrame, key: str) -> DataFrame:
    """Revenue of kept (line, price) pairs per ``key`` and month.

    ``orders`` carries ``id``, ``ordered_ts`` and, unless ``key`` is a product
    column, ``key`` itself. Units are summed as integers per (product, key,
    month) - a set the size of the catalogue times the months - with a
    map-side partial aggregate, so the large shuffle of lines ends in a few
    rows per task. Only those sums meet the broadcast prices of the same
    product and year and are multiplied in exact decimals; this is exact
    because every line of a group matches the same price rows. The 'yyyy-MM'
    label is formatted on aggregated rows only.

    With a catalogue too large to broadcast, there are nearly as many such sums as
    lines. Then lines are spread over tasks by number, for their join and for the sums.
    """
    goods_cols = [key] if key == "wood_type_id" else []
    lines = t.lookup_join(t.order_contents.select("order_id", "good_id", "quantity"),
                          _kept_goods(t, length_over, *goods_cols), "good_id", "inner",
                          "goods", "wood_types")
    order_cols = ["ordered_ts"] + ([] if goods_cols else [key])
    large = not t.is_small("goods")
    if large and not t.is_small("wood_orders"):
        lines = t.spread(lines, "order_id")
    lines = with_orders(lines, t.broadcast(orders, "wood_orders"), *order_cols).select(
        "good_id", key, month_start("ordered_ts").alias("_month"), "quantity")
    units = ((t.spread(lines, "good_id", key, "_month") if large else lines).groupBy("good_id", key, "_month")
             .agg(F.sum("quantity").alias("units"))
             .withColumn("_year", order_year("_month")))
    prices = t.broadcast(t.prices.select("good_id", order_year("date_start").alias("_year"),
                                         "price"), "prices")
    priced = units.join(prices, ["good_id", "_year"])
    rev = (F.col("units").cast("decimal(20,0)") * F.col("price")).alias("rev")
    return (priced.select(key, "_month", rev)
            .groupBy(key, "_month").agg(money_sum(F.col("rev")).alias("revenue"))
            .select(F.date_format("_month", "yyyy-MM").alias("month"), key, "revenue"))


def orders_with_buyers(t: SalesTables, buyers: DataFrame) -> DataFrame:
    """Every order with the columns that ``buyers`` has for its ``client_id``.

    The buyer map is broadcast when its size check passes. Otherwise the join
    splits off the buyers holding a large share of the orders (one may hold a
    third of them): those few are broadcast, the rest join by shuffle.
    """
    orders = t.wood_orders.select("id", "ordered_ts", "client_id")
    if t.is_small("buyers"):
        return orders.join(F.broadcast(buyers), "client_id", "left")
    return hot_key_split_join(orders, buyers, "client_id", "left")


def orders_with_client_type(t: SalesTables, default_type: str = DEFAULT_CLIENT_TYPE) -> DataFrame:
    """Orders with the buyer's stored client type, or ``default_type`` when the
    buyer is missing, unknown or has no type."""
    joined = orders_with_buyers(t, t.buyers.select(F.col("id").alias("client_id"), "client_type"))
    return joined.select("id", "ordered_ts",
                         with_default(F.col("client_type"), default_type).alias("client_type"))


def monthly_revenue(t: SalesTables, length_over=10,
                    default_type: str = DEFAULT_CLIENT_TYPE) -> DataFrame:
    """The report: revenue by 'yyyy-MM' month and client type from logs longer
    than ``length_over`` fit for ships or houses, exact to the cent.

    The client type is the buyer's as stored, or ``default_type`` when the
    buyer is missing, unknown or has no type.
    """
    orders = orders_with_client_type(t, default_type)
    return priced_units(t, length_over, orders, "client_type").select(
        "month", "client_type", "revenue").orderBy(*report_order())


def segment_of(client_type, default_type: str = DEFAULT_CLIENT_TYPE):
    """A stored client type folded onto a segment: white space (the no-break
    space included) trimmed and case folded; NULL becomes ``default_type``."""
    return F.coalesce(folded(client_type), F.lit(default_type))


def monthly_revenue_by_segment(t: SalesTables, length_over=10,
                               default_type: str = DEFAULT_CLIENT_TYPE) -> DataFrame:
    """The revenue report with client-type spellings folded together
    ('Retail', 'retail ' and 'retail' are one segment), so that a month has
    one row per segment instead of one per spelling."""
    orders = orders_with_client_type(t, default_type).withColumn(
        "client_type", segment_of(F.col("client_type"), default_type))
    return priced_units(t, length_over, orders, "client_type").select(
        "month", "client_type", "revenue").orderBy(*report_order())


def monthly_revenue_by_wood_type(t: SalesTables, length_over=10) -> DataFrame:
    """The same revenue split by material id instead of client type."""
    return priced_units(t, length_over, t.wood_orders, "wood_type_id").select(
        "month", "wood_type_id", "revenue")


def revenue_lines(t: SalesTables, default_type: str = DEFAULT_CLIENT_TYPE) -> DataFrame:
    """The report's per-line relation before the length filter and grouping:
    one row per kept (line, price) pair with client type, month, length and
    line revenue. The client type is attached to the orders (through the
    checked buyer map), so the lines meet only the orders in a shuffle."""
    typed = (goods_of_known_type(t.goods, t.wood_types, "for_ships", "for_houses")
             .where(F.col("for_ships") | F.col("for_houses"))
             .select(F.col("id").alias("good_id"), "length_m"))
    lines = t.lookup_join(t.order_contents.select("order_id", "good_id", "quantity"), typed,
                          "good_id", "inner", "goods", "wood_types")
    lines = with_orders(lines, orders_with_client_type(t, default_type), "client_type",
                        "ordered_ts")
    pairs = price_pairs(lines, t.broadcast(t.prices, "prices"))
    return pairs.select(
        "client_type", month_label("ordered_ts").alias("month"), "length_m",
        line_revenue(F.col("quantity"), F.col("price")).alias("rev"))


def revenue_pivot(report: DataFrame, categories=CLIENT_TYPES) -> DataFrame:
    """One row per month with one revenue column per client type, by month."""
    return pivot_series(report, "month", "client_type", "revenue", categories).orderBy("month")


def revenue_year_over_year(report: DataFrame) -> DataFrame:
    """Each report row next to the same client type's revenue one year earlier."""
    year = F.substring("month", 1, 4).cast("int")
    same_month = Window.partitionBy("client_type", F.substring("month", 6, 2)).orderBy(year)
    last = F.lag(F.struct(year.alias("year"), "revenue")).over(same_month)
    joined = report.withColumn("_last", last).withColumn(
        "prev_revenue", F.when(F.col("_last.year") == year - 1, F.col("_last.revenue")))
    return joined.select("month", "client_type", "revenue", "prev_revenue",
                         (F.col("revenue") - F.col("prev_revenue")).cast(MONEY).alias("change"))


def revenue_year_to_date(report: DataFrame) -> DataFrame:
    """Year-to-date revenue per client type, month by month."""
    with_year = report.withColumn("_year", F.substring("month", 1, 4))
    ytd = running_total(with_year, ["client_type", "_year"], "month", "revenue", "ytd_revenue")
    return ytd.select("month", "client_type", "revenue",
                      F.col("ytd_revenue").cast(MONEY).alias("ytd_revenue"))


def revenue_share(report: DataFrame) -> DataFrame:
    """Each client type's share of its month's revenue, as a double."""
    totals = report.groupBy("month").agg(F.sum("revenue").alias("_total"))
    joined = report.join(totals, "month")
    share = F.when(F.col("_total") != 0, F.col("revenue").cast("double") / F.col("_total").cast("double"))
    return joined.select("month", "client_type", "revenue", share.alias("share"))


def _revenue_sql(client_type: str) -> str:
    """SQL for the report's rows. Logs are summed per buyer, product and month
    first; a product's prices of a year then apply to the sum, all of them
    together. ``client_type`` is the expression for a buyer's stored type."""
    return f"""
WITH suitable AS (
  SELECT id AS good_id FROM goods
  WHERE length_m > 10 AND wood_type_id IN (SELECT id FROM wood_types WHERE for_ships OR for_houses)
), year_prices AS (
  SELECT good_id, year(date_start) AS price_year, SUM(price) AS price FROM prices GROUP BY ALL
), units AS (
  SELECT client_id, good_id, date_trunc('month', ordered_ts) AS sold, SUM(quantity) AS n
  FROM order_contents SEMI JOIN suitable USING (good_id)
  JOIN wood_orders ON wood_orders.id = order_id
  GROUP BY ALL
), typed AS (
  SELECT units.*, (SELECT {client_type} FROM buyers WHERE buyers.id = client_id) AS stored_type FROM units
)
SELECT strftime(sold, '%Y-%m') AS month, COALESCE(stored_type, 'retail') AS client_type,
       CAST(SUM(CAST(n AS DECIMAL(18,0)) * price) AS DECIMAL(38,2)) AS revenue
FROM typed JOIN year_prices ON year_prices.good_id = typed.good_id AND price_year = year(sold)
GROUP BY ALL
"""


_REPORT_ORDER = "ORDER BY month, revenue DESC NULLS FIRST, client_type"

# The report as SQL (length over 10, default 'retail').
MONTHLY_REVENUE_SQL = _revenue_sql("client_type") + _REPORT_ORDER

# Revenue of long ship- or house-grade logs by month and material.
MONTHLY_REVENUE_BY_WOOD_TYPE_SQL = """
WITH long_logs AS (
  SELECT id AS good_id, wood_type_id FROM goods
  WHERE length_m > 10 AND wood_type_id IN (SELECT id FROM wood_types WHERE for_ships OR for_houses)
), sold AS (
  SELECT wood_type_id, good_id, date_trunc('month', ordered_ts) AS sold_in, SUM(quantity) AS logs
  FROM order_contents JOIN long_logs USING (good_id) JOIN wood_orders ON id = order_id
  GROUP BY ALL
)
SELECT strftime(sold_in, '%Y-%m') AS month, wood_type_id,
       CAST(SUM(CAST(logs AS DECIMAL(18,0)) * price) AS DECIMAL(38,2)) AS revenue
FROM sold JOIN prices USING (good_id)
WHERE year(date_start) = year(sold_in)
GROUP BY ALL
"""

# The report with client types trimmed and case folded.
MONTHLY_REVENUE_BY_SEGMENT_SQL = _revenue_sql(
    "lower(regexp_replace(client_type, '^[\\s\u00a0]+|[\\s\u00a0]+$', '', 'g'))") + _REPORT_ORDER

# The report pivoted to one column per client type.
REVENUE_PIVOT_SQL = """
WITH r AS (""" + _revenue_sql("client_type") + """)
SELECT month,
       MAX(revenue) FILTER (WHERE client_type = 'retail') AS retail,
       MAX(revenue) FILTER (WHERE client_type = 'shipyards') AS shipyards,
       MAX(revenue) FILTER (WHERE client_type = 'traders') AS traders
FROM r GROUP BY month ORDER BY month
"""

_REPORT_CTE = "WITH r AS (" + _revenue_sql("client_type") + ")\n"

# The report next to the same month of the previous year.
REVENUE_YEAR_OVER_YEAR_SQL = _REPORT_CTE + """
SELECT r.month, r.client_type, r.revenue, p.revenue AS prev_revenue,
       CAST(r.revenue - p.revenue AS DECIMAL(38,2)) AS change
FROM r LEFT JOIN r p
  ON p.client_type = r.client_type
 AND p.month = strftime(CAST(r.month || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m')
"""

# Year-to-date revenue per client type.
REVENUE_YEAR_TO_DATE_SQL = _REPORT_CTE + """
SELECT month, client_type, revenue,
       CAST(SUM(revenue) OVER (PARTITION BY client_type, substr(month, 1, 4) ORDER BY month
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS ytd_revenue
FROM r
"""

# Each client type's share of its month.
REVENUE_SHARE_SQL = _REPORT_CTE + """
SELECT month, client_type, revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY month) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY month) AS DOUBLE)
       END AS share
FROM r
"""
