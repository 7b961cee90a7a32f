"""What changed between two exports of a table that has no key."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logyard.sources.sinks import load_table, save_table


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each distinct row whose number of copies differs between two tables of the same
    columns, with its copies in both (``n_before``, ``n_after``). NULL equals NULL.

    Both tables go through one aggregate, which adds up copies before the shuffle, so a
    row that occurs very often is no burden.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = before.select("*", one.alias("n_before"), none.alias("n_after")).unionByName(
        after.select("*", none.alias("n_before"), one.alias("n_after")))
    return both.groupBy(*before.columns).agg(
        F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")).where("n_before <> n_after")


def with_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` with ``n_after`` copies of each row that ``changes`` lists; its other rows stay as they are."""
    listed = changes.select(*(F.col(c).alias(f"_{c}") for c in table.columns))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in table.columns))
    copies = changes.where("n_after > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "n_after")))
    return table.join(listed, same, "left_anti").unionByName(copies.select(*table.columns))


def bring_up_to_date(spark: SparkSession, saved: str, after: DataFrame, out_dir: str) -> DataFrame:
    """Compare the table saved at ``saved`` with a newer export, save the changes to
    ``out_dir/changes`` and the table with those changes to ``out_dir/table``, and return the changes.

    The saved table itself stays as it is, so a run that is stopped can start again.
    """
    before = load_table(spark, saved, after.schema)
    save_table(changed_rows(before, after), f"{out_dir}/changes")
    changes = load_table(spark, f"{out_dir}/changes")
    save_table(with_changes(before, changes), f"{out_dir}/table")
    return changes
