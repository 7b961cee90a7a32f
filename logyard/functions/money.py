"""Exact money arithmetic.

Revenue is computed in decimals end to end: quantity (int) times price
(decimal(12,2)) is an exact decimal(23,2), and sums are widened to
decimal(38,2). Nothing is rounded and no float ever touches money.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
LINE_MONEY = "decimal(23,2)"


def line_revenue(quantity: Column, price: Column) -> Column:
    """quantity x price, NULL when either is NULL; negative corrections stay negative."""
    return (quantity.cast("decimal(10,0)") * price).cast(LINE_MONEY)


def money_sum(x: Column) -> Column:
    """Exact sum as decimal(38,2); NULLs are ignored and an all-NULL group gives NULL."""
    return F.sum(x).cast(MONEY)
