"""Turning long report rows into wide series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_series(df: DataFrame, index: str, category: str, value: str,
                 categories: Sequence[str]) -> DataFrame:
    """One row per ``index`` value with one column per category.

    Categories are given up front, so Spark needs no extra pass to discover
    them; they are matched byte for byte and other values fill no column (the
    index row is still kept). A missing cell is NULL. Each cell takes the value
    of the single matching row.
    """
    return (df.groupBy(index).pivot(category, list(categories)).agg(F.first(value))
            .select(index, *categories))
