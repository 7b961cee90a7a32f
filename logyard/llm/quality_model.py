"""A text quality classifier: logistic regression over hashed word n-grams.

Words, marks and pairs of them are hashed into buckets. The weights are learned
by follow-the-regularised-leader updates on shards of a bounded sample of
labelled texts and then averaged; a score is the sparse dot product of a text's
buckets and the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logyard.llm.shingles import run_hashes
from logyard.llm.tables import bounded_batches, read_table

BUCKETS = 2 ** 18
#: Labelled texts used for learning, at most; a larger table is sampled by hashed id.
TRAINING_TEXTS = 16_000
SHARDS, TURNS = 4, 12
#: Step size, its offset, and the penalties on weights (absolute and squared).
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.01, 0.01
#: A text is predicted to be good from this score on.
GOOD_SCORE = 0.3
_WORDS = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[^\sA-Za-z0-9\x80-\xff]+")


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and their values, a vector of length one; bucket 0
    is always set. Runs of four words that occurred before count in bucket 1."""
    words = _WORDS.findall(text or b"")
    long_runs = run_hashes(words, 4)
    again = len(long_runs) - len(np.unique(long_runs))
    hashed = np.concatenate([run_hashes(words, 1), run_hashes(words, 2)])
    buckets, counts = np.unique(hashed % np.uint64(BUCKETS - 2) + np.uint64(2), return_counts=True)
    values = np.sqrt(counts)
    size = max(1.0, float(np.sqrt(counts.sum())))
    return (np.concatenate(([0, 1], buckets)).astype(np.int64),
            np.concatenate(([1.0, 3 * again / max(1, len(long_runs))], values / size)))


def _chance(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def learned(texts: list[bytes | None], labels: list[int]) -> np.ndarray:
    """Weights after several turns of updates over the texts, in the given order."""
    vectors = [features(text) for text in texts]
    pull, steps = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at) -> np.ndarray:
        free = np.sign(pull[at]) * np.maximum(np.abs(pull[at]) - L1, 0)
        return -free / ((BETA + np.sqrt(steps[at])) / ALPHA + L2)

    for _ in range(TURNS):
        for (buckets, values), label in zip(vectors, labels):
            now = weights(buckets)
            slope = (_chance(now @ values) - label) * values
            grown = steps[buckets] + slope ** 2
            pull[buckets] += slope - (np.sqrt(grown) - np.sqrt(steps[buckets])) / ALPHA * now
            steps[buckets] = grown
    return weights(slice(None))


def fit(labelled: DataFrame) -> np.ndarray:
    """Weights from labelled texts (``doc_id``, ``text``, ``label`` 0 or 1), the
    mean over shards. No labelled text gives weights of zero."""
    usable = labelled.where("label in (0, 1)")
    parts = 1_000_000
    share = min(parts, parts * TRAINING_TEXTS // max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < share).select(
        F.pmod(F.hash("doc_id"), F.lit(SHARDS)).alias("shard"), F.xxhash64("doc_id", F.lit(1)).alias("place"),
        F.col("text").cast("binary").alias("text"), "label")

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        weights = learned(list(rows["text"]), list(rows["label"]))
        return pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()]})

    shards = sample.groupBy("shard").applyInPandas(learn, "weights binary").collect()
    if not shards:
        return np.zeros(BUCKETS)
    return np.mean([np.frombuffer(bytes(row.weights), np.float32) for row in shards], axis=0)


def scored(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Per document (``doc_id``, ``text``) its ``score``, the chance that it is
    good. Null and empty texts get the score of a text without words."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text"):
            scores = []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                buckets, values = features(text)
                scores.append(_chance(sent.value[buckets] @ values))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score. One fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    weights = fit(docs.where(~held_out).join(labels, "doc_id"))
    return scored(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score",
        F.when(F.col("score") >= GOOD_SCORE, 1).otherwise(0).alias("predicted"))
