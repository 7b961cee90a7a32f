"""Data-quality checks on the raw export: quarantining unusable lines,
finding lines the revenue report drops, doubled prices, backdated orders,
client-type spellings and orders without lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logyard.functions import order_year
from logyard.operators.joins import goods_of_known_type, with_orders
from logyard.sources.sinks import check_replaceable
from logyard.sources.tables import SalesTables

# Reasons a line cannot count, in the order they are checked.
LINE_REASONS = ("no_order", "no_good", "no_quantity", "bad_quantity")


def classify_lines(t: SalesTables) -> DataFrame:
    """Every stored line with the first reason it cannot count (NULL when usable).

    The existence checks are left joins against the key columns only, so each
    line comes out exactly once: the orders and goods ids are unique.
    """
    orders = t.wood_orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_has_order"))
    goods = t.goods.select(F.col("id").alias("good_id"), F.lit(True).alias("_has_good"))
    lines = t.lookup_join(t.order_contents.select("order_id", "good_id", "quantity")
                          .join(orders, "order_id", "left"), goods, "good_id", "left", "goods")
    reason = (F.when(F.col("_has_order").isNull(), F.lit("no_order"))
              .when(F.col("_has_good").isNull(), F.lit("no_good"))
              .when(F.col("quantity").isNull(), F.lit("no_quantity"))
              .when(F.col("quantity") <= 0, F.lit("bad_quantity")))
    return lines.select("order_id", "good_id", "quantity", reason.alias("reason"))


def split_lines(spark: SparkSession, t: SalesTables, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write usable lines to ``out_dir/table=clean`` and failing lines with
    their reason to ``out_dir/table=quarantine`` in a single pass, replacing
    earlier output, and return both tables as read back.

    Both tables come from one job writing one partitioned folder, so no line is
    computed twice, lost or doubled; the two tables are its two partitions.
    """
    classified = classify_lines(t).withColumn(
        "table", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    check_replaceable(spark, out_dir)
    classified.write.mode("overwrite").partitionBy("table").parquet(out_dir)
    written = spark.read.schema(
        "order_id bigint, good_id bigint, quantity int, reason string, table string").parquet(out_dir)
    clean = written.where(F.col("table") == "clean").select("order_id", "good_id", "quantity")
    quarantine = written.where(F.col("table") == "quarantine").select(
        "order_id", "good_id", "quantity", "reason")
    return clean, quarantine


def unpriced_lines(t: SalesTables, length_over=10) -> DataFrame:
    """Lines the revenue report drops because their product has no price in
    the order's year: per (year, product), how many lines and units."""
    kept = (goods_of_known_type(t.goods.where(F.col("length_m") > F.lit(length_over)),
                                t.wood_types, "for_ships", "for_houses")
            .where(F.col("for_ships") | F.col("for_houses"))
            .select(F.col("id").alias("good_id")))
    lines = t.lookup_join(t.order_contents.select("order_id", "good_id", "quantity"), kept,
                          "good_id", "inner", "goods", "wood_types")
    lines = with_orders(lines, t.wood_orders.where(F.col("ordered_ts").isNotNull()), "ordered_ts")
    per_good_year = (lines.groupBy(order_year("ordered_ts").cast("int").alias("year"), "good_id")
                     .agg(F.count(F.lit(1)).alias("n_lines"),
                          F.sum("quantity").cast("bigint").alias("n_items")))
    priced = t.prices.select("good_id", order_year("date_start").cast("int").alias("year"))
    return per_good_year.join(t.broadcast(priced, "prices"), ["good_id", "year"], "left_anti") \
        .select("year", "good_id", "n_lines", "n_items")


def unpriced_revenue_estimate(t: SalesTables, length_over=10) -> DataFrame:
    """What the unpriced lines would have earned: their units per (year,
    product) priced at the product's price of the nearest earlier year that
    has one, else of the nearest later year.

    A year's reference price is the price of its latest start date (the
    largest, if that date has several). The nearest year is found as-of
    style with a window per product over its years - the unpriced years and
    the priced years interleaved in year order, ``last``/``first`` ignoring
    gaps - so no (year, year) pairs are formed; a product's window holds one
    row per year, however many lines it sold.
    """
    unpriced = unpriced_lines(t, length_over).select(
        "good_id", "year", "n_items", F.lit(None).cast("decimal(12,2)").alias("ref_price"),
        F.lit(True).alias("_unpriced"))
    latest = (t.prices.where(F.col("price").isNotNull())
              .groupBy("good_id", order_year("date_start").cast("int").alias("year"))
              .agg(F.max(F.struct("date_start", "price")).alias("_m")))
    ref = latest.select("good_id", "year", F.lit(None).cast("bigint").alias("n_items"),
                        F.col("_m.price").alias("ref_price"), F.lit(False).alias("_unpriced"))
    by_year = Window.partitionBy("good_id").orderBy("year")
    before = F.last("ref_price", ignorenulls=True).over(
        by_year.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("ref_price", ignorenulls=True).over(
        by_year.rowsBetween(1, Window.unboundedFollowing))
    est = unpriced.unionByName(ref).withColumn("est_price", F.coalesce(before, after))
    return est.where("_unpriced").select(
        "year", "good_id", "n_items", "est_price",
        (F.col("n_items").cast("decimal(20,0)") * F.col("est_price")).cast("decimal(38,2)")
        .alias("est_revenue"))


def repeated_prices(t: SalesTables) -> DataFrame:
    """Products with two or more price rows in a calendar year."""
    return (t.prices.groupBy("good_id", order_year("date_start").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("price").alias("n_prices"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"))
            .where(F.col("n_rows") >= 2))


_DAY_US = 86_400_000_000

# Orders per id range of the backdating check: a range is sorted in one task.
IDS_PER_RANGE = 1_000_000


def backdated_orders(t: SalesTables, ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """Orders whose time lies more than a day before that of the order entered
    just before them (the previous id).

    "Previous in id order" is a global order, which a plain window would
    compute in one task. Instead the ids are cut into ranges of a fixed width,
    which hold at most as many orders since ids are unique; each range finds its predecessors with a window, and the
    first order of each range takes the last order of the nearest non-empty
    range before it, looked up in a table with one row per range.
    """
    orders = t.wood_orders.where(F.col("ordered_ts").isNotNull()).select("id", "ordered_ts")
    ranged = orders.withColumn("_range", F.floor(F.col("id") / ids_per_range))
    w = Window.partitionBy("_range").orderBy("id")
    within = ranged.select("id", "ordered_ts", "_range",
                           F.lag("id").over(w).alias("prev_id"),
                           F.lag("ordered_ts").over(w).alias("prev_ts"))
    tails = ranged.groupBy("_range").agg(F.max_by(F.struct("id", "ordered_ts"), "id").alias("tail"))
    tails = tails.select(F.col("_range"),
                         F.lag("tail").over(Window.orderBy("_range")).alias("before"))
    linked = (within.join(F.broadcast(tails), "_range", "left")
              .select("id", "ordered_ts",
                      F.coalesce("prev_id", F.col("before.id")).alias("prev_id"),
                      F.when(F.col("prev_id").isNull(), F.col("before.ordered_ts"))
                      .otherwise(F.col("prev_ts")).alias("prev_ts")))
    gap_us = F.expr("timestampdiff(MICROSECOND, ordered_ts, prev_ts)")
    return (linked.where(gap_us > _DAY_US)
            .select("id", "ordered_ts", "prev_id",
                    F.floor(gap_us / F.lit(_DAY_US)).cast("int").alias("lag_days")))


def client_type_spellings(t: SalesTables) -> DataFrame:
    """Every stored client-type value (byte for byte, NULL included) with how
    many buyers and orders carry it. Orders are counted per buyer first, so
    the large buyer is one row by the time it meets the buyers table."""
    per_buyer = (t.wood_orders.where(F.col("client_id").isNotNull())
                 .groupBy(F.col("client_id").alias("id")).agg(F.count(F.lit(1)).alias("n")))
    buyers = t.buyers.select("id", "client_type")
    with_orders_n = buyers.join(per_buyer, "id", "left")
    return with_orders_n.groupBy("client_type").agg(
        F.count(F.lit(1)).alias("n_buyers"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_orders"))


def orders_without_lines(t: SalesTables) -> DataFrame:
    """Orders whose id appears as no line's order id.

    The lines' order ids are de-duplicated first: the lines of an order are
    stored together, so the map-side step shrinks the shuffle, and the anti
    join reuses the resulting partitioning by id.
    """
    with_lines = t.order_contents.select(F.col("order_id").alias("id")).distinct()
    return t.wood_orders.select("id", "client_id", "ordered_ts").join(with_lines, "id", "left_anti")


# Lines that cannot count, with the first failing reason.
FAILING_LINES_SQL = """
SELECT order_id, good_id, quantity, reason FROM (
  SELECT oc.order_id, oc.good_id, oc.quantity,
         CASE WHEN oc.order_id NOT IN (SELECT id FROM wood_orders) THEN 'no_order'
              WHEN oc.good_id IS NULL OR oc.good_id NOT IN (SELECT id FROM goods) THEN 'no_good'
              WHEN oc.quantity IS NULL THEN 'no_quantity'
              WHEN oc.quantity <= 0 THEN 'bad_quantity' END AS reason
  FROM order_contents oc) c
WHERE reason IS NOT NULL
"""

# Lines of kept long products that have no price for the order's year.
UNPRICED_LINES_SQL = """
SELECT CAST(year(o.ordered_ts) AS INTEGER) AS year, oc.good_id,
       COUNT(*) AS n_lines, CAST(SUM(oc.quantity) AS BIGINT) AS n_items
FROM order_contents oc
JOIN wood_orders o ON o.id = oc.order_id
JOIN goods g ON g.id = oc.good_id
JOIN wood_types wt ON wt.id = g.wood_type_id
WHERE o.ordered_ts IS NOT NULL AND g.length_m > 10 AND (wt.for_ships OR wt.for_houses)
  AND NOT EXISTS (SELECT 1 FROM prices p
                  WHERE p.good_id = oc.good_id AND year(p.date_start) = year(o.ordered_ts))
GROUP BY 1, 2
"""

# Unpriced units valued at the nearest earlier (else later) year's price.
UNPRICED_REVENUE_ESTIMATE_SQL = """
WITH unpriced AS (""" + UNPRICED_LINES_SQL + """), last_start AS (
  SELECT good_id, CAST(year(date_start) AS INTEGER) AS year, MAX(date_start) AS d
  FROM prices WHERE price IS NOT NULL GROUP BY 1, 2
), ref AS (
  SELECT l.good_id, l.year, MAX(p.price) AS ref_price
  FROM last_start l JOIN prices p ON p.good_id = l.good_id AND p.date_start = l.d
  WHERE p.price IS NOT NULL GROUP BY 1, 2
), est AS (
  SELECT u.year, u.good_id, u.n_items,
         COALESCE((SELECT r.ref_price FROM ref r WHERE r.good_id = u.good_id AND r.year < u.year
                   ORDER BY r.year DESC LIMIT 1),
                  (SELECT r.ref_price FROM ref r WHERE r.good_id = u.good_id AND r.year > u.year
                   ORDER BY r.year LIMIT 1)) AS est_price
  FROM unpriced u
)
SELECT year, good_id, n_items, est_price,
       CAST(CAST(n_items AS DECIMAL(20,0)) * est_price AS DECIMAL(38,2)) AS est_revenue
FROM est
"""

# Products with more than one price row in a year.
REPEATED_PRICES_SQL = """
SELECT good_id, CAST(year(date_start) AS INTEGER) AS year, COUNT(*) AS n_rows,
       COUNT(DISTINCT price) AS n_prices, MIN(price) AS min_price, MAX(price) AS max_price
FROM prices GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

# Orders more than a day earlier than the order entered before them.
BACKDATED_ORDERS_SQL = """
SELECT id, ordered_ts, prev_id,
       CAST(date_diff('microsecond', ordered_ts, prev_ts) // 86400000000 AS INTEGER) AS lag_days
FROM (
  SELECT id, ordered_ts, LAG(id) OVER (ORDER BY id) AS prev_id,
         LAG(ordered_ts) OVER (ORDER BY id) AS prev_ts
  FROM wood_orders WHERE ordered_ts IS NOT NULL) s
WHERE date_diff('microsecond', ordered_ts, prev_ts) > 86400000000
"""

# Stored client-type spellings with buyer and order counts.
CLIENT_TYPE_SPELLINGS_SQL = """
SELECT b.client_type, COUNT(*) AS n_buyers, CAST(COALESCE(SUM(n.n), 0) AS BIGINT) AS n_orders
FROM buyers b
LEFT JOIN (SELECT client_id, COUNT(*) AS n FROM wood_orders GROUP BY 1) n ON n.client_id = b.id
GROUP BY b.client_type
"""

# Orders with no line.
ORDERS_WITHOUT_LINES_SQL = """
SELECT id, client_id, ordered_ts FROM wood_orders
WHERE id NOT IN (SELECT order_id FROM order_contents)
"""
