"""Ranked lexical search: the best documents for each of many queries, exactly.

A document is a vector of impacts, one per term, and a query a vector of term weights; the
score is their product. Only terms of the queries count, so the vectors are short.

1. One pass over the texts stores each document's counts of query terms and its length.
2. Each task orders its documents by the length of their impact vectors, longest first, and
   takes them in buckets.
3. A bucket is left out for a query if even its longest vector, pointing the query's way,
   could not reach the ten best so far (Cauchy-Schwarz).
4. Inside a bucket, the query's heaviest terms are multiplied first. What the rest can add is
   bounded by the lengths of what is left of both vectors; documents below the bound are out.
5. The others get their exact score in integers, and every task gives its ten best per query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logyard.llm.tables import bounded_batches, read_table
from logyard.sources.interim import stored

#: Documents reported per query.
BEST = 10
#: Documents per bucket.
BUCKET = 4_096
#: Share of a query's squared length that its heaviest terms hold, multiplied before the others.
HEAVY_SHARE = 0.6
#: Bytes of query texts searched for in one pass over the documents.
QUERY_BYTES = 4_000_000

#: ASCII letters in lower case and digits stay, as do all other characters; the rest parts terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text: runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_TERM_BYTES).split() if text else []


def impact(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term's occurrences add to a score per unit of weight; ``norm`` is 100 for a
    document of average length, and grows with it."""
    return 1_000_000_000 * count // (1_000 * count + 8 * norm)


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list, list[list[bytes]]]]:
    """The queries' ids and distinct terms, in blocks of a bounded size."""
    texts = queries.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // QUERY_BYTES
    for block in range(blocks):
        terms: dict = {}
        for row in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            terms.setdefault(row.item_id, set()).update(terms_of(bytes(row.text)))
        terms = {item: sorted(found) for item, found in terms.items() if found}
        yield list(terms), list(terms.values())


def _term_counts(docs: DataFrame, numbers: Broadcast) -> DataFrame:
    """Each document's number of terms, and how often it holds which query terms."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.value
        for batch in bounded_batches(batches, "text"):
            lengths, held, counts = [], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                terms = terms_of(text)
                lengths.append(len(terms))
                known = Counter(filter(None, map(number.get, terms)))
                held.append(list(known.keys()))
                counts.append(list(known.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], names=["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


class _Bucket:
    """Documents with impact vectors of similar length, and their entries by term."""

    def __init__(self, rows: pa.Table, n_terms: int):
        self.ids = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self.squared = rows["squared"].to_numpy()
        terms = rows["terms"].combine_chunks()
        counts = rows["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(self.ids)), terms.value_lengths().to_numpy())
        term = terms.flatten().to_numpy()
        order = np.argsort(term, kind="stable")
        self.docs = doc[order]
        self.impacts = impact(counts, rows["norm"].to_numpy()[doc])[order]
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 2))

    def entries(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents, impacts and weights of all entries of some terms."""
        spans = [slice(self.starts[term], self.starts[term + 1]) for term in terms]
        sizes = [span.stop - span.start for span in spans]
        return (np.concatenate([self.docs[span] for span in spans]),
                np.concatenate([self.impacts[span] for span in spans]), np.repeat(weights, sizes))

    def best(self, query: _Query, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the best, given the score that is needed, with exact scores."""
        if query.length * math.sqrt(self.squared[0]) * 1.000001 < least:
            return self.ids[:0], self.ids[:0]
        size = len(self.ids)
        docs, impacts, weights = self.entries(query.terms[:query.heavy], query.weights[:query.heavy])
        scores = np.bincount(docs, weights * impacts, size)
        rest = np.maximum(self.squared - np.bincount(docs, impacts.astype(float) ** 2, size), 0)
        able = scores + query.rest * np.sqrt(rest) * 1.000001 + 1 >= max(least, 2)
        docs, impacts, weights = self.entries(query.terms, query.weights)
        chosen = able[docs]
        exact = np.zeros(size, np.int64)
        np.add.at(exact, docs[chosen], (weights * impacts)[chosen])
        found = np.flatnonzero(exact >= max(least, 1))
        return self.ids[found], exact[found]


class _Query:
    """A query's terms with their weights, heaviest first."""

    def __init__(self, terms: list[int], weights: np.ndarray):
        order = np.argsort(-weights[terms], kind="stable")
        self.terms = np.array(terms, np.int64)[order]
        self.weights = weights[self.terms]
        squares = np.cumsum(self.weights.astype(float) ** 2)
        self.length = math.sqrt(squares[-1])
        self.heavy = int(np.searchsorted(squares, HEAVY_SHARE * squares[-1])) + 1
        self.rest = math.sqrt(squares[-1] - squares[self.heavy - 1])


def _search(vectors: DataFrame, queries: Broadcast) -> DataFrame:
    """The ten best documents of every task for each query."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, weights = queries.value
        wanted = [_Query(terms, weights) for terms in listed]
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(wanted)

        def search(rows: pa.Table) -> None:
            bucket = _Bucket(rows, len(weights))
            for at, query in enumerate(wanted):
                ids, scores = best[at]
                more_ids, more_scores = bucket.best(query, int(scores[-1]) if len(scores) == BEST else 0)
                if len(more_ids):
                    ids, scores = np.append(ids, more_ids), np.append(scores, more_scores)
                    order = np.lexsort((ids, -scores))[:BEST]
                    best[at] = ids[order], scores[order]

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) >= BUCKET:
                search(pa.Table.from_batches(held))
                held = []
        if sum(x.num_rows for x in held):
            search(pa.Table.from_batches(held))
        sizes = [len(ids) for ids, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best), dtype=np.int32), sizes)),
             pa.array(np.concatenate([none, *[ids for ids, _ in best]])),
             pa.array(np.concatenate([none, *[scores for _, scores in best]]))], names=["query", "doc_id", "score"])

    return vectors.mapInArrow(scan, "query int, doc_id bigint, score bigint")


def best_documents(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query (``item_id``, ``text``) its ten best documents (``doc_id``, ``text``) with
    a ``score`` above 0, ``rank``ed from 1; equal scores by ascending ``doc_id``.

    A query counts each of its terms once, and a term weighs more the fewer documents hold it.
    Null and empty texts have no terms, so they neither find anything nor are found. Texts with
    the same ``item_id`` make one query. A repeated document is found as often as it occurs.
    """
    spark = docs.sparkSession
    results = []
    for ids, terms in _query_blocks(queries):
        number = {term: at for at, term in enumerate(sorted(set().union(*terms)), 1)}
        counted = stored(_term_counts(docs, spark.sparkContext.broadcast(number)), "term-counts")
        n_docs, length = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = np.zeros(len(number) + 1, np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            held[row.term] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
        norm = F.expr(f"10 + (90 * n * {n_docs}L) div {max(length, 1)}L")
        squared = F.expr("aggregate(counts, 0D, (total, count) -> total"
                         " + power((1000000000L * count) div (1000L * count + 8 * norm), 2))")
        vectors = counted.where("size(terms) > 0").withColumn("norm", norm).withColumn("squared", squared)
        sent = spark.sparkContext.broadcast(([[number[term] for term in found] for found in terms], weights))
        names = spark.createDataFrame(list(enumerate(ids)), queries.select(
            F.lit(0).alias("query"), "item_id").schema)
        found = _search(vectors.drop("n").sortWithinPartitions(F.desc("squared")), sent)
        results.append(stored(found.join(F.broadcast(names), "query"), "found-documents"))
    found = results[0]
    for further in results[1:]:
        found = found.union(further)
    order = Window.partitionBy("query", "item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST).select(
        "item_id", "rank", F.expr("nullif(doc_id, 9223372036854775807)").alias("doc_id"), "score")


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
