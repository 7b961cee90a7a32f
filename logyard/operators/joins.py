"""Joins between order lines and the tables around them.

The only join of two large tables is lines with orders on ``order_id``; it is
a shuffle (sort-merge) join on a key that is unique on the orders side, so the
hot product and the large buyer do not skew it. Every other join has a
catalogue-sized side that is broadcast after a size check
(``SalesTables.broadcast``) or runs after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logyard.functions import order_year


def with_orders(lines: DataFrame, orders: DataFrame, *order_cols: str) -> DataFrame:
    """Attach columns of each line's order; lines of unknown orders drop out."""
    o = orders.select(F.col("id").alias("order_id"), *order_cols)
    return lines.join(o, "order_id", "inner")


def goods_of_known_type(goods: DataFrame, wood_types: DataFrame, *type_cols: str) -> DataFrame:
    """Products whose ``wood_type_id`` names a material, with material columns."""
    wt = wood_types.select(F.col("id").alias("wood_type_id"), *type_cols)
    return goods.join(wt, "wood_type_id", "inner")


def price_pairs(lines: DataFrame, prices: DataFrame, ts: str = "ordered_ts",
                keep_date_start: bool = False) -> DataFrame:
    """Pair each line with every price row of its product that starts in the
    same calendar year as the order.

    Only the year of ``date_start`` is compared: a price starting in July still
    applies in January, no price that year drops the line, and two price rows
    give two pairs. This is an equi-join on ``(good_id, year)``, so the planner
    can broadcast the price list or hash both sides; it is not an as-of join.
    """
    cols = [F.col("good_id"), order_year("date_start").alias("_price_year"), F.col("price")]
    if keep_date_start:
        cols.append(F.col("date_start"))
    p = prices.select(*cols)
    return (lines.withColumn("_price_year", order_year(ts))
            .join(p, ["good_id", "_price_year"], "inner")
            .drop("_price_year"))


def with_client_type(orders: DataFrame, buyers: DataFrame, key: str = "client_id") -> DataFrame:
    """Attach the stored client type of each order's buyer, keeping every order.

    NULL when the buyer id is NULL, names no buyer, or the type is NULL.
    """
    b = buyers.select(F.col("id").alias(key), "client_type")
    return orders.join(b, key, "left")


def hot_key_split_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "left",
                       hot_share: float = 0.01, total_rows: int | None = None) -> DataFrame:
    """Join ``big`` to ``lookup`` (unique on ``key``) when ``lookup`` is too large
    to broadcast and a few keys may hold a large share of ``big``.

    Keys holding at least ``hot_share`` of ``big``'s rows are found with a
    map-side-combined count; there are at most ``1 / hot_share`` of them, so
    their lookup rows are broadcast and the hot rows of ``big`` are joined in
    place, spread over all tasks. The other rows take an ordinary shuffle
    join, in which no key is large. Rows with a NULL key match nothing: a left
    join keeps them where they are, other joins drop them. ``total_rows`` (for
    example a stored row count) saves counting ``big``.
    """
    without_key = big.where(F.col(key).isNull())
    big = big.where(F.col(key).isNotNull())
    total = total_rows if total_rows is not None else big.count()
    threshold = max(1, int(total * hot_share))
    hot = (big.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") >= threshold).select(key))
    hot_lookup = lookup.join(F.broadcast(hot), key, "left_semi")
    hot_rows = big.join(F.broadcast(hot), key, "left_semi").join(F.broadcast(hot_lookup), key, how)
    cold_rows = big.join(F.broadcast(hot), key, "left_anti").join(lookup, key, how)
    joined = hot_rows.unionByName(cold_rows)
    if how != "left":
        return joined
    return joined.unionByName(without_key.select("*", *[
        F.lit(None).cast(f.dataType).alias(f.name) for f in lookup.schema if f.name != key]))


def lookup_join(big: DataFrame, lookup: DataFrame, key: str, how: str, small: bool,
                total_rows: int | None = None) -> DataFrame:
    """Join ``big`` to a ``lookup`` unique on ``key``: broadcast when ``small``
    (its size check passed), otherwise with hot keys split off.

    For a semi join the lookup contributes no columns, so its key column alone
    is joined."""
    if small:
        return big.join(F.broadcast(lookup), key, how)
    if how == "left_semi":
        return hot_key_split_join(big, lookup.select(key), key, "inner", total_rows=total_rows)
    return hot_key_split_join(big, lookup, key, how, total_rows=total_rows)
