"""Approximate reports: distinct buyers per month, quantity percentiles per
material, and the most frequent products on order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logyard.functions import month_label
from logyard.operators.sketches import approx_distinct, approx_quantiles, frequent_values
from logyard.sources.tables import SalesTables


def distinct_buyers_per_month(t: SalesTables, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buyer ids per month (unknown buyer ids count too)."""
    orders = t.wood_orders.where(F.col("ordered_ts").isNotNull() & F.col("client_id").isNotNull())
    return approx_distinct(orders.withColumn("month", month_label("ordered_ts")), ["month"],
                           "client_id", "n_buyers", lg_k)


def quantity_percentiles(t: SalesTables, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line quantity per material (NULL its own group)."""
    goods = t.goods.select(F.col("id").alias("good_id"), "wood_type_id")
    lines = t.lookup_join(t.order_contents.select("good_id", "quantity"), goods, "good_id",
                          "inner", "goods")
    return approx_quantiles(lines, ["wood_type_id"], "quantity", [0.5, 0.9, 0.99],
                            ["p50", "p90", "p99"], accuracy)


def most_frequent_goods(t: SalesTables, share: float = 0.01) -> DataFrame:
    """The products on at least ``share`` of the order lines, with their line counts."""
    return frequent_values(t.order_contents.select("good_id"), "good_id", share, "n_lines")
