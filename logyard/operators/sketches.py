"""Approximate aggregates with bounded memory per group.

All three are ordinary aggregate expressions with partial (map-side) steps,
so a hot key costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence, col: str, name: str,
                    lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct ``col`` values per key.

    Uses Spark's DataSketches HLL aggregate: the partial state is one compact
    binary sketch per key and task (2^``lg_k`` four-bit registers), merged
    after the shuffle. ``lg_k`` = 14 gives a relative standard error near
    0.8%, so every group stays well within a few percent.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))
    return df.groupBy(*keys).agg(est.cast("bigint").alias(name))


def approx_quantiles(df: DataFrame, keys: Sequence, col: str,
                     fractions: Sequence[float], names: Sequence[str],
                     accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style percentile estimates per key.

    Each estimate is a value of the group whose rank is within
    ``n / accuracy`` of the requested rank.
    """
    q = F.percentile_approx(col, list(fractions), accuracy).alias("_q")
    out = df.where(F.col(col).isNotNull()).groupBy(*keys).agg(q)
    return out.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def frequent_values(df: DataFrame, col: str, share: float, name: str = "n") -> DataFrame:
    """The non-NULL values of ``col`` on at least ``share`` of its non-NULL rows,
    with their counts.

    Counts come from a hash aggregate with map-side combining: each task sends
    one row per distinct value, so the result is exact and costs one shuffle of
    the distinct values.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
    total = counts.agg(F.sum(name).alias("total")).scalar()
    return counts.where(F.col(name) >= share * total)
