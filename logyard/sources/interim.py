"""Intermediate tables: written once, read by later steps, removed when used up."""

from __future__ import annotations

from collections.abc import Iterable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from logyard.session import fresh_folder

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared checkpoint space and read
    back: lineage ends there, and a lost executor loses nothing. The shuffle
    files of the write are given up once it has ended."""
    return stored_in_turn([df], purpose)


def stored_in_turn(parts: Iterable[DataFrame], purpose: str) -> DataFrame:
    """The rows of all ``parts`` (at least one, with equal columns) as one stored
    table. Each part is written before the next begins, so only one part's
    shuffle files take disk space at a time."""
    path = None
    for part in parts:
        spark = part.sparkSession
        path = path or fresh_folder(spark, purpose)
        before = spark.conf.get(_CLEAN_UP, "false")
        spark.conf.set(_CLEAN_UP, "true")
        try:
            part.write.mode("append").parquet(path)
        finally:
            spark.conf.set(_CLEAN_UP, before)
    table = spark.read.schema(part.schema).parquet(path)
    _folders[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Remove tables that ``stored`` wrote in this run, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
