"""An upserted result table fed by ``foreachBatch``.

Each micro-batch of a stateful aggregation in update mode carries the new
totals of the keys it changed. The table keeps one folder per micro-batch,
``version=<batch id>``: a batch reads the latest version below its own id,
replaces the changed keys and writes its own version. A batch that is run
again after a failure reads the same input and rewrites the same version, so
a restart neither loses nor doubles anything (the stream's checkpoint holds
the source offsets and aggregation state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class UpsertTable:
    """A result table kept as one version per micro-batch, upserted by key."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.schema = schema

    def _versions(self) -> DataFrame:
        return self.spark.read.schema("version bigint").parquet(f"{self.root}/committed")

    def latest_version(self, below: int | None = None) -> int | None:
        """The newest committed version, optionally below a batch id; None when empty."""
        try:
            versions = self._versions()
            if below is not None:
                versions = versions.where(F.col("version") < below)
            return versions.agg(F.max("version")).first()[0]
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def read(self, version: int | None = None) -> DataFrame:
        """The table at ``version`` (default: the newest)."""
        if version is None:
            version = self.latest_version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/data/version={version}")

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Replace the rows of the changed keys (and add new keys) as version
        ``batch_id``; a micro-batch that changed nothing writes no version.

        The micro-batch is used several times (emptiness, keys, rows), so it
        is persisted for the duration of the upsert instead of re-running the
        stateful aggregation for each use; it holds one row per changed key.
        """
        cols = [f.name for f in self.spark.createDataFrame([], self.schema).schema.fields]
        changed = changed.select(*cols).persist()
        try:
            if changed.isEmpty():
                return
            previous = self.latest_version(below=batch_id)
            if previous is None:
                merged = changed
            else:
                kept = self.read(previous).join(changed.select(*self.keys), self.keys, "left_anti")
                merged = kept.unionByName(changed)
            merged.write.mode("overwrite").parquet(f"{self.root}/data/version={batch_id}")
            (self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("version"))
             .write.mode("overwrite").parquet(f"{self.root}/committed/batch={batch_id}"))
        finally:
            changed.unpersist()
