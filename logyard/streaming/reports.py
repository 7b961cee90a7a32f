"""Streaming weekly units and monthly revenue.

Order lines are the stream; orders, products, materials, prices and buyers
are looked up as tables (stream-static joins, the catalogue sides broadcast
after their size check). The running totals live in Spark's state store,
keyed by week or by (month, client type): one entry per period and type, so
state stays small however long the stream runs, and no watermark is set
because a line for an old week or month, however late, must still update it.
Each micro-batch upserts the changed totals into an ``UpsertTable``.

Cost at scale: a stream-static join reads the static side anew for every
micro-batch, so the orders lookup scans the orders table per batch. Keep
micro-batches large (``maxFilesPerTrigger`` or an available-now trigger over
accumulated files) so that the scan is paid for many lines at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logyard.functions import line_revenue, month_label, order_year, week_start, with_default
from logyard.operators.joins import goods_of_known_type
from logyard.plans.monthly_revenue import DEFAULT_CLIENT_TYPE
from logyard.schemas import ORDER_CONTENTS
from logyard.sources.tables import SalesTables
from logyard.streaming.upsert import UpsertTable

WEEKLY_SCHEMA = "week date, n_items bigint"
MONTHLY_SCHEMA = "month string, client_type string, revenue decimal(38,2)"


def line_stream(spark: SparkSession, path: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines arriving as Parquet files, with the declared schema. ``path``
    is a folder, or a pattern, which may also match a single file."""
    reader = spark.readStream.schema(ORDER_CONTENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def weekly_unit_changes(lines: DataFrame, t: SalesTables) -> DataFrame:
    """Streaming units per week of lines with a known order, product and material."""
    typed = t.broadcast(goods_of_known_type(t.goods, t.wood_types).select(
        F.col("id").alias("good_id")), "goods", "wood_types")
    orders = t.wood_orders.where(F.col("ordered_ts").isNotNull()).select(
        F.col("id").alias("order_id"), week_start("ordered_ts").alias("week"))
    counted = lines.join(typed, "good_id").join(orders, "order_id")
    return counted.groupBy("week").agg(F.sum("quantity").cast("bigint").alias("n_items"))


def monthly_revenue_changes(lines: DataFrame, t: SalesTables, length_over=10,
                            default_type: str = DEFAULT_CLIENT_TYPE) -> DataFrame:
    """Streaming revenue per (month, client type), priced and filtered as the report."""
    kept = (goods_of_known_type(t.goods.where(F.col("length_m") > F.lit(length_over)),
                                t.wood_types, "for_ships", "for_houses")
            .where(F.col("for_ships") | F.col("for_houses"))
            .select(F.col("id").alias("good_id")))
    orders = t.wood_orders.select(F.col("id").alias("order_id"), "client_id", "ordered_ts")
    prices = t.broadcast(t.prices.select("good_id", order_year("date_start").alias("_year"),
                                         "price"), "prices")
    buyers = t.broadcast(t.buyers.select(F.col("id").alias("client_id"), "client_type"), "buyers")
    pairs = (lines.join(t.broadcast(kept, "goods", "wood_types"), "good_id")
             .join(orders, "order_id")
             .withColumn("_year", order_year("ordered_ts"))
             .join(prices, ["good_id", "_year"])
             .join(buyers, "client_id", "left"))
    return (pairs.groupBy(month_label("ordered_ts").alias("month"),
                          with_default(F.col("client_type"), default_type).alias("client_type"))
            .agg(F.sum(line_revenue(F.col("quantity"), F.col("price"))).cast("decimal(38,2)")
                 .alias("revenue")))


def start_upserting(changes: DataFrame, table: UpsertTable, checkpoint: str,
                    available_now: bool = True, processing_time: str | None = None,
                    name: str | None = None) -> StreamingQuery:
    """Run ``changes`` in update mode, upserting each micro-batch into ``table``."""
    writer = (changes.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: table.upsert(df, batch_id)))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_weekly_units(spark: SparkSession, lines: DataFrame, t: SalesTables,
                     root: str) -> DataFrame:
    """Process every line available now and return the upserted weekly table."""
    table = UpsertTable(spark, f"{root}/table", ["week"], WEEKLY_SCHEMA)
    q = start_upserting(weekly_unit_changes(lines, t), table, f"{root}/checkpoint")
    q.awaitTermination()
    return table.read()


def run_monthly_revenue(spark: SparkSession, lines: DataFrame, t: SalesTables,
                        root: str) -> DataFrame:
    """Process every line available now and return the upserted revenue table."""
    table = UpsertTable(spark, f"{root}/table", ["month", "client_type"], MONTHLY_SCHEMA)
    q = start_upserting(monthly_revenue_changes(lines, t), table, f"{root}/checkpoint")
    q.awaitTermination()
    return table.read()


# Final weekly table once every line has streamed.
STREAMED_WEEKLY_UNITS_SQL = """
SELECT CAST(date_trunc('week', o.ordered_ts) AS DATE) AS week,
       CAST(SUM(oc.quantity) AS BIGINT) AS n_items
FROM order_contents oc
JOIN wood_orders o ON o.id = oc.order_id
JOIN goods g ON g.id = oc.good_id
JOIN wood_types wt ON wt.id = g.wood_type_id
WHERE o.ordered_ts IS NOT NULL
GROUP BY 1
"""
