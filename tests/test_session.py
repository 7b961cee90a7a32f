"""Where jobs put their folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.types import StructType

from logyard.session import checkpoint_root, fresh_folder, report_folder
from logyard.sources.tables import SchemaMismatch, read_declared


def test_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root
    a, b = fresh_folder(spark, "x"), fresh_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_report_folder_is_stable_per_source(spark):
    assert report_folder(spark, "/data/a", "r") == report_folder(spark, "/data/a/", "r")
    assert report_folder(spark, "/data/a", "r") != report_folder(spark, "/data/b", "r")


def test_types_are_checked_in_every_file(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.range(30).repartition(3).write.parquet(path)
    declared = StructType.fromDDL("id bigint")
    assert read_declared(spark, path, declared).count() == 30
    spark.range(5).selectExpr("cast(id as int) as id").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, declared)
