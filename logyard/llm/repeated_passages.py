"""Removing passages that occur more than once in a corpus.

A passage is a run of enough consecutive words, wherever in a sentence it starts
or ends. Of every run that repeats, in one document or over several, all
occurrences but the first (smallest document id, then position) are removed;
the rest of the text stays as it is. Of words that repeat themselves over and
over, one turn stays.

Hashing every run of every text would make as many rows as there are words. So the
runs are first narrowed down: of the shorter runs inside a run, the one with the
smallest hash is its anchor. Equal runs have equal anchors, so only runs whose
anchor repeats are hashed and compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logyard.llm.shingles import run_hashes
from logyard.llm.tables import bounded_batches, read_table
from logyard.sources.interim import stored

#: Words of the shortest passage, and of an anchor.
RUN_WORDS, ANCHOR_WORDS = 25, 10
_BORDER = re.compile(r"(?<=[.!?])\s+|\n+")
_WHITE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


def sentences(text: str) -> list[str]:
    """The sentences of a text with the white space after them; joined, they are the text."""
    cuts = [0, *(m.end() for m in _BORDER.finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


def _runs(text: str | None) -> tuple[list[bytes], np.ndarray]:
    """The words of a text, separated by ASCII white space and with A-Z lower-cased,
    and the hash of the run from each word on that has enough after it."""
    words = text.encode().lower().split() if text else []
    return words, run_hashes(words, RUN_WORDS) if len(words) >= RUN_WORDS else np.empty(0, np.uint64)


def _anchors(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a text's anchors and the words they start at."""
    words = text.encode().lower().split() if text else []
    if len(words) < RUN_WORDS:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    short = run_hashes(words, ANCHOR_WORDS)
    inside = np.lib.stride_tricks.sliding_window_view(short, RUN_WORDS - ANCHOR_WORDS + 1)
    places = np.unique(inside.argmin(axis=1) + np.arange(len(inside)))
    return short[places], places


def _anchored_runs(text: str, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs around anchors, with the word each starts at first."""
    _, runs = _runs(text)
    near = np.zeros(len(runs), bool)
    for back in range(RUN_WORDS - ANCHOR_WORDS + 1):
        starts = anchors - back
        near[starts[(starts >= 0) & (starts < len(runs))]] = True
    places = np.flatnonzero(near)
    distinct, first = np.unique(runs[places], return_index=True)
    return distinct, places[first]


def _placed(docs: DataFrame, found_in, *given: str) -> DataFrame:
    """A row (``run``, ``doc_id``, ``place``) for all that ``found_in`` finds in a
    text and the ``given`` columns of its row."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", 2_000_000):
            more = [[np.asarray(x) for x in batch[name].to_pylist()] for name in given]
            found = [found_in(*row) for row in zip(batch["text"].to_pylist(), *more)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([runs for runs, _ in found]).view(np.int64)),
                 batch["doc_id"].take(pa.array(np.repeat(np.arange(len(found)), [len(runs) for runs, _ in found]))),
                 pa.array(np.concatenate([places for _, places in found]).astype(np.int32))],
                names=["run", "doc_id", "place"])

    return docs.select("doc_id", "text", *given).mapInArrow(scan, "run bigint, doc_id bigint, place int")


def _without(text: str, later: list[int]) -> tuple[str, int]:
    """A text without its runs that an earlier document has (``later`` has a place
    of each) or an earlier place in it, and how many whole sentences that removes."""
    words, runs = _runs(text)
    _, first, kind = np.unique(runs, return_index=True, return_inverse=True)
    known = np.zeros(len(first), bool)
    known[kind[np.asarray(later, np.int64)]] = True
    again = np.flatnonzero(known[kind] | (first[kind] < np.arange(len(runs))))
    if not len(again):
        return text, 0
    steps = np.zeros(len(words) + 1, np.int64)
    steps[again] += 1
    steps[again + RUN_WORDS] -= 1
    gone = np.cumsum(steps) > 0

    raw = text.encode()
    white = np.concatenate(([True], _WHITE[np.frombuffer(raw, np.uint8)]))
    starts = np.append(np.flatnonzero(white[:-1] & ~white[1:]), len(raw))
    borders = starts[np.flatnonzero(np.diff(gone, prepend=False))].tolist()
    cuts = [0, *borders, len(raw)]
    kept = b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2]))

    ends = np.searchsorted(starts[:-1], np.cumsum([0] + [len(part.encode()) for part in sentences(text)]))
    lost = np.concatenate(([0], np.cumsum(gone)))[ends]
    return kept.decode(), int(np.sum((np.diff(ends) > 0) & (np.diff(lost) == np.diff(ends))))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``) its text without repeated passages,
    ``n_sentences`` before and ``n_removed``, those of which nothing is left.

    Null texts stay null, with no sentences. ``doc_id`` names a document once.
    """
    anchors = stored(_placed(docs, _anchors), "passage-anchors")
    repeated = anchors.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run")
    near = stored(anchors.join(repeated, "run").groupBy("doc_id").agg(
        F.collect_list("place").alias("anchors")), "repeated-anchors")
    found = stored(_placed(docs.select("doc_id", "text").join(near, "doc_id"), _anchored_runs, "anchors"),
                   "passage-runs")
    originals = found.groupBy("run").agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last")) \
        .where("original < last").select("run", "original")
    later = stored(found.join(originals, "run").where("doc_id <> original")
                   .groupBy("doc_id").agg(F.collect_list("place").alias("later")), "later-passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text"):
            texts, totals, removed = [], [], []
            for text, places in zip(batch["text"].to_pylist(), batch["later"].to_pylist()):
                kept, n_removed = _without(text, places or []) if text else (text, 0)
                texts.append(kept)
                totals.append(len(sentences(text)) if text else 0)
                removed.append(n_removed)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string()), pa.array(totals, pa.int64()),
                 pa.array(removed, pa.int64())], names=["doc_id", "text", "n_sentences", "n_removed"])

    return docs.select("doc_id", "text").join(later, "doc_id", "left").mapInArrow(
        cut, "doc_id bigint, text string, n_sentences bigint, n_removed bigint")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text freed of passages that an earlier place already has."""
    return without_repeats(read_table(spark, folder, "documents"))
