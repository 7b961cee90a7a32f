"""Declared schemas of the six sales tables.

Every reader uses these instead of inferring types, so a file that was
exported with another type fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


# Column names and types of the yard's sales database export.
WOOD_ORDERS = _schema(("id", LongType()), ("client_id", LongType()),
                      ("ordered_ts", TimestampNTZType()), ("comment", StringType()))
ORDER_CONTENTS = _schema(("order_id", LongType()), ("good_id", LongType()),
                         ("quantity", IntegerType()))
GOODS = _schema(("id", LongType()), ("wood_type_id", LongType()), ("length_m", DecimalType(6, 2)),
                ("diameter_cm", IntegerType()), ("title", StringType()))
WOOD_TYPES = _schema(("id", LongType()), ("name", StringType()), ("for_ships", BooleanType()),
                     ("for_houses", BooleanType()))
BUYERS = _schema(("id", LongType()), ("client_type", StringType()), ("name", StringType()))
PRICES = _schema(("good_id", LongType()), ("date_start", DateType()),
                 ("price", DecimalType(12, 2)))

SALES_SCHEMAS: dict[str, StructType] = {
    "wood_orders": WOOD_ORDERS,
    "order_contents": ORDER_CONTENTS,
    "goods": GOODS,
    "wood_types": WOOD_TYPES,
    "buyers": BUYERS,
    "prices": PRICES,
}
