"""Session settings and shared scratch space.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster), never under a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around; see README for the reasoning.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "logyard", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must be present. Only a local-mode session
    without it gets a fresh folder of its own, so that tests and laptops work.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
    root = tempfile.mkdtemp(prefix="logyard-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/logyard/{purpose}-{uuid.uuid4().hex[:12]}"


def report_folder(spark: SparkSession, source: str, name: str) -> str:
    """The stable folder where a report computed from ``source`` is saved:
    rerunning the report replaces it."""
    key = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/logyard/reports/{key}/{name}"
