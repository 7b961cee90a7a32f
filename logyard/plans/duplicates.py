"""Buyers that were probably registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logyard.operators.components import connected_components


def compared_name(name: Column) -> Column:
    """A name in lower case with single spaces; any Unicode white space counts as one."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def one_edit_links(names: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct ``name``s (each with a ``node``) one
    inserted, deleted or replaced character apart, directly or through others.

    Each name is written with every character left out in turn. Names that are alike
    without the character at one place differ by a replacement there, and each links to
    the first of them; a name that equals another one without a character differs by an
    insertion. No two names need to be compared.
    """
    cut = names.select("node", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.char_length("name")),
        lambda at: F.concat(F.substring("name", F.lit(1), at - 1), F.substring("name", at + 1, F.char_length("name")))))
        .alias("at", "rest"))
    # As many names at most as there are characters to replace.
    first = F.min("node").over(Window.partitionBy("at", "rest"))
    replaced = cut.select(F.col("node").alias("a"), first.alias("b")).where("a <> b")
    inserted = cut.join(names.select(F.col("node").alias("b"), F.col("name").alias("rest")), "rest")
    return replaced.union(inserted.select(F.col("node").alias("a"), "b"))


def duplicate_groups(buyers: DataFrame) -> DataFrame:
    """Buyers whose names are equal or linked by single typing errors, with ``group_id``, the
    smallest id of their group. Buyers without a name or without a partner are left out."""
    named = buyers.select("id", compared_name(F.col("name")).alias("name")).where("name <> ''")
    names = named.groupBy("name").agg(F.min("id").alias("node"), F.count("*").alias("n"))
    joined = connected_components(one_edit_links(names))
    grouped = names.join(joined, "node", "left").withColumn("group_id", F.coalesce("component", "node"))
    several = grouped.groupBy("group_id").agg(F.sum("n").alias("members")).where("members > 1")
    return named.join(grouped.join(several, "group_id").select("name", "group_id"), "name").select("id", "group_id")
