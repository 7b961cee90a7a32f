"""Column expressions shared by the reports. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from logyard.functions.dates import (
    date_literal, in_range, in_year, month_label, month_start, ntz_literal, order_date,
    order_year, week_start,
)
from logyard.functions.money import LINE_MONEY, MONEY, line_revenue, money_sum

__all__ = [
    "date_literal", "in_range", "in_year", "month_label", "month_start", "ntz_literal",
    "order_date", "order_year", "week_start",
    "LINE_MONEY", "MONEY", "line_revenue", "money_sum",
]
