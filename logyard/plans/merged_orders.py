"""The sales tables with orders merged by day and client type.

The sales reports use nothing of an order but its day and its buyer's client type.
So all orders that agree in both can stand as one, and these merged orders are few
enough to broadcast. Lines then meet the stored orders in one shuffle join for any
number of reports, instead of one for each report.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import functions as F

from logyard.functions import order_date
from logyard.operators.joins import with_orders
from logyard.plans.monthly_revenue import orders_with_buyers
from logyard.sources.interim import release, stored
from logyard.sources.tables import SalesTables


@contextmanager
def merged_orders(t: SalesTables) -> Iterator[SalesTables]:
    """``t`` with one order for each day and client type, holding the lines of all
    its orders. Orders without a time, which no report counts, are left out.

    The tables can be read inside the ``with`` block only.
    """
    kept = []

    def keep(df, purpose):
        kept.append(stored(df, purpose))
        return kept[-1]

    try:
        # One buyer stands for all of the same client type. Buyers listed more than
        # once can have several types, so all types of a buyer are compared.
        types = (t.buyers.groupBy(F.col("id").alias("client_id"))
                 .agg(F.sort_array(F.collect_list(F.struct("client_type"))).alias("types")))
        first = keep(types.groupBy("types").agg(F.min("client_id").alias("first_buyer")), "client-types")
        orders = keep(orders_with_buyers(t, types.join(first, "types").select("client_id", "first_buyer"))
                      .where(F.col("ordered_ts").isNotNull())
                      .select("id", order_date("ordered_ts").alias("day"), "first_buyer"), "order-days")
        merged = keep(orders.select("day", "first_buyer").distinct()
                      .select(F.monotonically_increasing_id().alias("id"), F.col("first_buyer").alias("client_id"),
                              F.col("day").cast("timestamp_ntz").alias("ordered_ts"),
                              F.lit(None).cast("string").alias("comment")), "merged-orders")
        buyers = t.buyers.join(first.select(F.col("first_buyer").alias("id")), "id", "left_semi")
        sales = t.replace(wood_orders=merged, buyers=buyers).check_size("wood_orders")

        numbers = sales.broadcast(merged.select(F.col("id").alias("merged_id"), "client_id",
                                                order_date("ordered_ts").alias("merged_day")), "wood_orders")
        numbered = orders.join(numbers, (F.col("day") == F.col("merged_day"))
                               & F.col("first_buyer").eqNullSafe(F.col("client_id")))
        lines = with_orders(t.spread(t.order_contents, "order_id"), numbered, "merged_id")
        yield sales.replace(order_contents=keep(
            lines.select(F.col("merged_id").alias("order_id"), "good_id", "quantity"), "merged-lines")
        ).check_size("wood_orders")
    finally:
        release(*kept)
