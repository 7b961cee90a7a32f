"""Finding and removing benchmark text in documents with a suffix automaton.

All benchmark items go into one automaton over words. A document's words are
streamed through it; after each word the automaton tells how many of the last
words stand together in some item. A stretch as long as the window (or a whole
item that is shorter) marks its words as hit, and the automaton's state names
the items. The work per document is linear in its length.

Words are runs of ASCII digits, ASCII letters (A-Z lower-cased) and all
characters from U+0080 up.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logyard.llm.tables import bounded_batches, read_table
from logyard.sources.interim import stored

#: Consecutive item words that count as a repeated window.
WINDOW_WORDS = 13
#: A document is contaminated when one word in so many is hit.
HIT_SHARE = 20
#: Item words held by one automaton; a larger benchmark takes several passes.
AUTOMATON_WORDS = 200_000

_SEPARATORS = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """The compared words of a UTF-8 text."""
    return text.lower().translate(_SEPARATORS).split() if text else []


class ItemAutomaton:
    """Generalised suffix automaton of tokenised items."""

    def __init__(self, items: list[list[bytes]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.words = {word for edges in self.next for word in edges}
        self.items: list[set[int]] = [set() for _ in self.next]
        self.whole: list[set[int]] = [set() for _ in self.next]
        for item, words in enumerate(items):
            state = 0
            for word in words:
                state = self.next[state][word]
                above = state
                while above > 0 and item not in self.items[above]:
                    self.items[above].add(item)
                    above = self.link[above]
            if 0 < len(words) < window:
                self.whole[state].add(item)
        self.short = [len(words) for words in items]
        self.shorter_whole = self._nearest_whole()

    def _state(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.next.append(edges)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state of the parent's longest string plus ``word``, parted from
        longer strings where needed."""
        state = self.next[parent][word]
        if self.length[state] == self.length[parent] + 1:
            return state
        part = self._state(self.length[parent] + 1, dict(self.next[state]), self.link[state])
        self.link[state] = part
        while parent >= 0 and self.next[parent].get(word) == state:
            self.next[parent][word] = part
            parent = self.link[parent]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _nearest_whole(self) -> list[int]:
        """Per state, itself or the nearest suffix state that ends a short item; -1 for none."""
        nearest = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            nearest[state] = state if self.whole[state] else nearest[self.link[state]]
        return nearest

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """The hit stretches of a text, as merged (first word, end) pairs, and
        the positions of the items whose windows occur in it."""
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        edges, link, length = self.next, self.link, self.length
        window, shorter_whole = self.window, self.shorter_whole
        state = size = 0
        for at, word in enumerate(words):
            if word not in self.words:
                state = size = 0
                continue
            while state and word not in edges[state]:
                state = link[state]
                size = length[state]
            state = edges[state].get(word, 0)
            size = size + 1 if state else 0
            reach = 0
            if size >= window:
                reach, holder = window, state
                while length[link[holder]] >= window:
                    holder = link[holder]
                found |= self.items[holder]
            whole = shorter_whole[state] if state else -1
            while whole > 0:
                for item in self.whole[whole]:
                    if self.short[item] <= size:
                        found.add(item)
                        reach = max(reach, self.short[item])
                whole = shorter_whole[link[whole]]
            if reach:
                start = at + 1 - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at + 1))
        return spans, found


def _automata(items: DataFrame, window: int) -> Iterator[Broadcast]:
    """Automata that together hold all items, each of a bounded size."""
    spark = items.sparkSession
    sized = items.where("text is not null").select(
        "item_id", F.col("text").cast("binary").alias("text"))
    total = sized.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // (6 * AUTOMATON_WORDS)
    for block in range(blocks):
        rows = sized.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield spark.sparkContext.broadcast((
            [row.item_id for row in rows],
            ItemAutomaton([words_of(bytes(row.text)) for row in rows], window)))


_FOUND = "doc_id bigint, n_words bigint, spans array<struct<start: int, end: int>>, items array<bigint>"


def _scan(docs: DataFrame, automaton: Broadcast) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, items = automaton.value
        for batch in bounded_batches(batches, "text"):
            counts, spans, found = [], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words = words_of(text)
                hit, numbers = items.matches(words)
                counts.append(len(words))
                spans.append([{"start": start, "end": end} for start, end in hit])
                found.append(sorted({names[n] for n in numbers} - {None}))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(found, pa.list_(pa.int64()))],
                names=["doc_id", "n_words", "spans", "items"])

    return docs.select("doc_id", "text").mapInArrow(scan, _FOUND)


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document (``doc_id``, ``text``) its word count, the stretches of words
    that repeat windows of ``items`` (``item_id``, ``text``), and those items.

    Null and empty texts have no words; null items and items without words
    match nothing; an item without an id marks words but is not named. ``doc_id`` names a document once.
    """
    passes = [_scan(docs, automaton) for automaton in _automata(items, window)]
    if len(passes) == 1:
        return passes[0]
    found = stored(passes[0], "benchmark-matches")
    for further in passes[1:]:
        found = found.unionByName(stored(further, "benchmark-matches"))
    merged = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    return merged.withColumn("spans", F.aggregate(
        "spans", F.expr("cast(array() as array<struct<start: int, end: int>>)"), _with_span))


def _with_span(spans, span):
    """Merged spans with one more that starts no earlier than the last."""
    last = F.element_at(spans, -1)
    joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
    touches = (F.size(spans) > 0) & (F.try_element_at(spans, F.lit(-1))["end"] >= span["start"])
    return F.when(touches, F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(joined))) \
        .otherwise(F.concat(spans, F.array(span)))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document how many of its words repeat benchmark windows, and whether
    that makes it contaminated: at least one word in twenty is hit."""
    hit = F.aggregate("spans", F.lit(0).cast("long"),
                      lambda total, span: total + span["end"] - span["start"])
    return benchmark_matches(docs, items).withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words")))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; the others stay as they are."""
    marked = contamination(docs, items).where("contaminated").select("doc_id")
    return docs.join(marked, "doc_id", "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of every document, with a digest of the items found in it."""
    names = F.array_sort(F.col("items").cast("array<string>"))
    return contamination(read_table(spark, folder, "documents"),
                         read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), "contaminated")
