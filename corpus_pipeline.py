"""Prepare a document corpus for training, stage by stage.

Every stage takes the documents that the one before it kept. Its result is
written as Parquet in the shared folder and read again, so a lost executor
costs one stage at most. All stages but the last return the documents' own columns.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logyard.llm.benchmark_overlap import without_contaminated
from logyard.llm.byte_pairs import VOCABULARY_FILE, broadcast_vocabulary, encode_texts
from logyard.llm.quality_rules import acceptable
from logyard.llm.secret_scan import without_secrets
from logyard.llm.similarity_join import one_of_each_group
from logyard.llm.tables import read_table
from logyard.sources.interim import stored


def keep_acceptable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return acceptable(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark text."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    masked = without_secrets(docs)
    return masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return encode_texts(docs, broadcast_vocabulary(spark, path))


STAGES = [("quality rules", keep_acceptable), ("near copies", drop_near_copies),
          ("benchmark text", drop_contaminated), ("secrets", mask_secrets), ("tokens", tokenize)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
