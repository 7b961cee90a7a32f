"""Spelling variants of words: rare words that differ by one letter from a common one.

1. Every run of letters is counted, in the texts' own spelling but for A-Z.
2. Two words one edit apart share their first or their last half. So each word is put
   into blocks by its first half, and by the first half of the word read backwards.
3. A block is a sorted list. All words of the block are compared with it at once, letter
   by letter: words of the list with the same beginning share one row of the edit matrix,
   of which three cells around the diagonal are enough. A stretch of the list whose common
   beginning is more than one edit away is left out as a whole.
4. A word's form is its most frequent neighbour, if that is frequent enough; the forms of
   forms lead to a root.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logyard.llm.tables import bounded_batches, read_table
from logyard.sources.interim import stored

#: Shortest word in letters, fewest occurrences, and how many times as frequent a form must be.
MIN_LETTERS, MIN_COUNT, FORM_RATIO = 6, 5, 5
#: In one of so many pairs of document and word, a letter is left out, as a typing error would.
SLIP_EVERY = 199
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 200_000
#: Letters in a block; larger ones are cut into parts that are compared pair by pair.
BLOCK_LETTERS = 40_000
#: Words compared at once, times the sizes of their blocks, and letters held at once.
COMPARED, HELD_LETTERS = 1_500_000, 2_000_000

_LETTERS = re.compile("[a-zÀ-ÿ]{%d,}" % MIN_LETTERS).findall


def with_slips(doc_id: int | None, counts: dict[str, int]) -> Iterator[tuple[str, int]]:
    """A document's words and counts, with a letter left out of some words. Which words
    and letters depends on the id and the word alone."""
    seed = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for word, n in counts.items():
        draw = zlib.crc32(word.encode(), seed)
        if draw % SLIP_EVERY == 0:
            at = draw % len(word)
            word = word[:at] + word[at + 1:]
        yield word, n


def word_counts(docs: DataFrame) -> DataFrame:
    """The ``word``s of all texts with their number of occurrences ``n``, without short
    and rare ones. Null and empty texts have none."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted():
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in bounded_batches(batches, "text"):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                for word, n in with_slips(doc_id, Counter(_LETTERS((text or b"").lower().decode()))):
                    counts[word] += n
                if len(counts) >= COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select("doc_id", "text").mapInArrow(scan, "word string, n bigint") \
        .where(F.char_length("word") >= MIN_LETTERS).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _blocks(words: DataFrame) -> DataFrame:
    """The sorted lists: a row per word and ``block``. A block holds words of ``size`` letters
    and of one more, as two words one edit apart differ by one letter in length at most."""
    rows = words.withColumn("size", F.char_length("word")).select(
        "word", "n", F.explode(F.expr("array(size, size - 1)")).alias("size"),
        F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards")) \
        .where(F.col("size") >= MIN_LETTERS) \
        .withColumn("letters", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))) \
        .withColumn("half", F.expr("substring(letters, 1, size div 2)"))
    large = rows.groupBy("size", "backwards", "half").agg(
        F.ceil(F.count("*") * F.col("size") / BLOCK_LETTERS).cast("int").alias("parts")).where("parts > 1")
    cut = rows.join(large, ["size", "backwards", "half"], "left") \
        .withColumn("part", F.expr("cast(pmod(xxhash64(word), coalesce(parts, 1)) as int)")) \
        .withColumn("other", F.expr("explode(sequence(0, coalesce(parts, 1) - 1))"))
    block = F.concat_ws(" ", "size", "backwards", "half", F.least("part", "other"), F.greatest("part", "other"))
    return cut.select("word", "letters", "n", "size", "backwards", "part", block.alias("block"),
                      (F.col("part") != F.col("other")).alias("mixed"))


def one_edit_apart(letters: np.ndarray, sizes: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                   queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a query and another word of its block that differ by exactly one edit.

    ``letters`` has a row of code points per word, with at least two zeros at its end; the
    rows from ``starts`` to ``ends`` are a word's block, sorted and alike in the first letters.
    """
    depth = MIN_LETTERS // 2
    same = letters[1:] == letters[:-1]
    shared = np.concatenate(([0], np.where(same.all(1), letters.shape[1], same.argmin(1))))
    query, low, high = queries, starts[queries], ends[queries]
    # Edits between the list's common beginning and the query's first depth - 1, depth and depth + 1 letters.
    less, equal, more = (np.full(len(query), edits, np.int8) for edits in (1, 0, 1))
    found = []
    while len(query):
        ended = sizes[low] == depth
        gap = sizes[query] - depth
        edits = np.select([gap == -1, gap == 0, gap == 1], [less, equal, more], 2)
        hit = ended & (edits == 1)
        found.append((query[hit], low[hit]))
        low = low + ended
        # Cut every stretch of the list where the next letter changes.
        borders = np.flatnonzero(shared <= depth)
        first = np.searchsorted(borders, low, "right")
        count = np.where(low < high, np.searchsorted(borders, high) - first + 1, 0)
        state = np.repeat(np.arange(len(query)), count)
        nth = np.arange(len(state)) - np.repeat(np.cumsum(count) - count, count)
        cut = np.append(borders, len(letters))
        at = first[state] + nth
        query, low, high = (query[state], np.where(nth == 0, low[state], cut[at - 1]),
                            np.minimum(cut[at], high[state]))
        letter = letters[low, depth]
        before, here, after = (letter != letters[query, depth + step] for step in (-1, 0, 1))
        new_less = np.minimum(less[state] + before, equal[state] + 1)
        new_equal = np.minimum(np.minimum(equal[state] + here, more[state] + 1), new_less + 1)
        new_more = np.minimum(more[state] + after, new_equal + 1)
        alive = np.minimum(np.minimum(new_less, new_equal), new_more) <= 1
        query, low, high = query[alive], low[alive], high[alive]
        less, equal, more = (row[alive].astype(np.int8) for row in (new_less, new_equal, new_more))
        depth += 1
    return np.concatenate([q for q, _ in found]), np.concatenate([w for _, w in found])


def _neighbours(rows: pa.Table) -> pa.RecordBatch:
    """For the words of whole blocks: how many neighbours they have there, and the most
    frequent one. Neighbours that another block finds as well are counted in one of them."""
    size, backwards, part, mixed, n = (rows[name].to_numpy() for name in ("size", "backwards", "part", "mixed", "n"))
    words, listed = (np.array(rows[name].to_pylist(), dtype=str) for name in ("word", "letters"))
    width = listed.dtype.itemsize // 4
    letters = np.zeros((len(listed), width + 2), np.uint32)
    letters[:, :width] = listed.view(np.uint32).reshape(len(listed), width)
    sizes = (letters != 0).sum(1)
    block = rows["block"].combine_chunks()
    borders = np.flatnonzero(pc.not_equal(block[1:], block[:-1]).to_numpy(zero_copy_only=False)) + 1
    borders = np.concatenate(([0], borders, [len(listed)]))
    starts, ends = (np.repeat(side, np.diff(borders)) for side in (borders[:-1], borders[1:]))
    several = np.flatnonzero(ends - starts > 1)
    parts = np.cumsum((ends - starts)[several]) // COMPARED
    pairs = [one_edit_apart(letters, sizes, starts, ends, queries)
             for queries in np.split(several, np.flatnonzero(np.diff(parts)) + 1) if len(queries)]
    query, near = (np.concatenate([pair[side] for pair in pairs] or [several]) for side in (0, 1))

    own = ((sizes[query] == size[query]) | (sizes[near] == size[query])) & (~mixed[query] | (part[query] != part[near]))
    query, near = query[own], near[own]
    # Read backwards, a pair with the same first half is another block's.
    elsewhere = backwards[query].copy()
    for step in range(1, int(size.max()) // 2 + 1):
        elsewhere &= (step > size[query] // 2) | (letters[query, sizes[query] - step] == letters[near, sizes[near] - step])
    query, near = query[~elsewhere], near[~elsewhere]
    order = np.lexsort((np.argsort(np.argsort(words))[near], -n[near], query))
    query, near = query[order], near[order]
    word, first, count = np.unique(query, return_index=True, return_counts=True)
    best = near[first]
    return pa.RecordBatch.from_arrays(
        [pa.array(words[word].tolist(), pa.string()), pa.array(count, pa.int64()),
         pa.array(words[best].tolist(), pa.string()), pa.array(n[best], pa.int64())],
        names=["word", "n_near", "form", "form_n"])


def neighbours(words: DataFrame) -> DataFrame:
    """Each of the distinct ``word``s (with counts ``n``) that has words one edit apart:
    their number ``n_near``, and the most frequent one as ``form`` with its count ``form_n``;
    of equally frequent ones the first in code-point order."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_letters = [], 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            held.append(batch)
            n_letters += batch.num_rows * batch["size"][-1].as_py()
            if n_letters < HELD_LETTERS:
                continue
            rows = pa.Table.from_batches(held)
            last = pc.index(rows["block"], rows["block"][-1]).as_py()
            if last:
                yield _neighbours(rows.slice(0, last))
                held = rows.slice(last).to_batches()
                n_letters = (rows.num_rows - last) * batch["size"][-1].as_py()
        if held:
            yield _neighbours(pa.Table.from_batches(held))

    found = _blocks(words).repartition("block").sortWithinPartitions("size", "block", "letters").mapInArrow(
        scan, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """The end of the chain that starts at each ``word`` and leads from ``form`` to form.
    Every turn doubles the steps taken; forms grow in frequency, so chains are short."""
    reached = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not reached.where("moved").isEmpty():
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stored(reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return reached.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of all texts (``doc_id``, ``text``) that are long and frequent enough: ``word``,
    its ``form`` (the most frequent word one edit apart, if at least five times as frequent,
    else null), its ``root`` (the last form of forms, the word itself if it has none), its
    count ``n``, the number ``n_near`` of words one edit apart, and the form's count ``form_n``.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased.
    Null and empty texts have no words; a repeated row counts again; no documents give no words.
    """
    words = stored(word_counts(docs), "words")
    near = words.join(neighbours(words), "word", "left")
    frequent = F.col("form_n") >= FORM_RATIO * F.col("n")
    formed = stored(near.select("word", F.when(frequent, F.col("form")).alias("form"), "n",
                                F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(frequent, F.col("form_n")).alias("form_n")), "word-forms")
    return formed.join(roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The frequent words of all documents with the more common spelling each may stand for."""
    return spelling_variants(read_table(spark, folder, "documents"))
