"""Document fingerprints that survive edits elsewhere in the text.

Every run of ``GRAM`` characters is hashed while it rolls over the text. Of each ``WINDOW``
consecutive hashes the smallest is a mark, the rightmost one if several are equal. So two
texts that share ``SPAN`` characters or more always share a mark, wherever the passage
stands, and only about one hash in ``WINDOW / 2`` is kept.

A mark is one 64-bit number: the hash in its upper half and, below, a number that falls as
the position grows. The least of some marks is then the rightmost smallest hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logyard.llm.tables import read_table
from logyard.llm.text_columns import let

#: Characters per hashed run, runs per window (a power of two), and the characters that a window covers.
GRAM, WINDOW = 8, 16
SPAN = GRAM + WINDOW - 1
#: Documents per stretch of ids when neighbours are looked up, and the most stretches.
STRETCH, STRETCHES = 500, 10_000

_HASH_BITS = -(1 << 32)


def _least_of_both(width: int) -> Callable[[Column], Column]:
    """From the least hash of each ``width`` runs, that of each ``2 * width``."""
    return lambda least: F.zip_with(least, F.slice(least, width + 1, F.size(least)), lambda a, b: F.least(a, b))


def marks(text: Column) -> Column:
    """The marks of a text in text order. A text of fewer characters than a run is a run
    itself, and one with fewer runs than a window is a window itself."""
    runs = F.greatest(F.char_length(text) - GRAM + 1, F.lit(1))
    # Four bytes a character, so that any run is found without reading what stands before it.
    rolled = let(F.encode(text, "UTF-32"), lambda raw: F.transform(
        F.sequence(F.lit(1), 4 * runs - 3, F.lit(4)),
        lambda at: F.xxhash64(F.substring(raw, at, 4 * GRAM)).bitwiseAND(F.lit(_HASH_BITS)) - at))
    for step in range(WINDOW.bit_length() - 1):
        rolled = let(rolled, _least_of_both(2 ** step))
    return F.array_distinct(F.slice(rolled, 1, F.greatest(runs - WINDOW + 1, F.lit(1))))


def hash_of(mark: Column) -> Column:
    """The hash that a mark stands for, a signed 32-bit number."""
    return F.shiftright(mark, 32)


def position_of(mark: Column) -> Column:
    """The character at which a mark's run starts, from 0."""
    return ((-mark).bitwiseAND(F.lit((1 << 32) - 1)) / 4).cast("int")


def _marks_before(found: Column, end: Column) -> Column:
    """Of a text's marks, those of its windows that end at character ``end`` or before."""
    def first_window(mark: Column, before: Column) -> Column:
        # A mark takes over when it enters the window as the smallest, or when the one before leaves.
        return F.when(hash_of(mark) <= hash_of(before), position_of(mark) - WINDOW + 1).otherwise(position_of(before) + 1)

    return F.filter(found, lambda mark, at: F.when(
        at == 0, end >= SPAN).otherwise(first_window(mark, F.get(found, at - 1)) + SPAN <= end))


def joined_marks(text: Column, found: Column, kept: Column, other: Column, other_found: Column, taken: Column) -> Column:
    """The marks of the first ``kept`` characters of a text followed by the first ``taken`` of
    another, from the marks of both; only the windows across the joint are hashed."""
    moved = lambda array, by: F.transform(array, lambda mark: mark - 4 * by.cast("long"))

    def joined(ends: Column) -> Column:
        kept, taken, start = ends["kept"], ends["taken"], F.greatest(ends["kept"] - SPAN + 1, F.lit(0))
        joint = F.concat(F.substring(text, start + 1, kept - start), F.substring(other, F.lit(1), F.least(taken, F.lit(SPAN - 1))))
        across = F.when((F.char_length(joint) >= SPAN) | (kept + taken < SPAN), moved(let(joint, marks), start)) \
            .otherwise(F.expr("cast(array() as array<bigint>)"))
        return F.array_distinct(F.concat(_marks_before(found, kept), across, moved(_marks_before(other_found, taken), kept)))

    # The two numbers are worked out once, not once per mark.
    return let(F.struct(kept.alias("kept"), taken.alias("taken")), joined)


def likeness(a: Column, b: Column) -> Column:
    """The share of two fingerprints' distinct hashes that both have."""
    hashes = lambda found: F.array_distinct(F.transform(found, hash_of))
    sets = F.struct(hashes(a).alias("a"), hashes(b).alias("b"))
    return let(sets, lambda x: let(F.size(F.array_intersect(x["a"], x["b"])), lambda both:
                                   both / (F.size(x["a"]) + F.size(x["b"]) - both)))


def written(found: Column) -> Column:
    """A fingerprint as text: each mark's hash in hexadecimal digits, @ and its position."""
    return F.concat_ws(" ", F.transform(found, lambda mark: F.concat(
        F.hex(F.shiftrightunsigned(mark, 32)), F.lit("@"), position_of(mark).cast("string"))))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``fingerprint``, the marks of ``text``; null counts as the empty
    text. An earlier ``fingerprint`` is replaced."""
    return docs.withColumn("fingerprint", marks(F.coalesce("text", F.lit(""))))


def with_next(docs: DataFrame) -> DataFrame:
    """Each document (``doc_id``, ``text``) with the ``next_text`` in descending order of ids and
    both fingerprints; the first one follows the last. Null ids come last, equal ids by text,
    and null texts are empty.

    The ids are cut into stretches of about equal size. The document after a stretch visits
    it, so that no stretch needs to see another one.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("id"))
    n = rows.count()
    stretches = max(1, min(n // STRETCH, STRETCHES))
    shares = [i / stretches for i in range(1, stretches)] or [0.0]
    cuts = rows.agg(F.percentile_approx("id", shares, 100 * stretches)).first()[0] or []
    known = F.array(*map(F.lit, cuts[:stretches - 1])).cast("array<bigint>")
    rows = rows.withColumn("stretch", F.size(F.filter(known, lambda cut: cut < F.col("id"))))
    # One row per stretch, so a single task can order them.
    higher, lowest = F.lead("stretch").over(Window.orderBy("stretch")), F.min("stretch").over(Window.partitionBy())
    visits = rows.groupBy("stretch").agg(F.max("id").alias("id")).select("id", F.coalesce(higher, lowest).alias("visited"))
    placed = rows.join(F.broadcast(visits), "id", "left").withColumn("place", F.explode(F.expr(
        "filter(array(struct(stretch, false as visitor), struct(visited as stretch, true as visitor)), x -> x.stretch is not null)"))) \
        .select("doc_id", "id", "text", "place.stretch", "place.visitor")
    order = Window.partitionBy("stretch").orderBy("visitor", F.desc("id"), "text")
    texts = placed.withColumn("next_text", F.lead("text").over(order))
    return fingerprints(texts).withColumn("next_fingerprint", F.lead("fingerprint").over(order)) \
        .where("not visitor").drop("id", "stretch", "visitor")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How each document's fingerprint bears the replacement of the text's last half by the
    beginning of the next document."""
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    taken = F.least(half, F.char_length("next_text"))
    edited = with_next(docs).withColumn("edited_fingerprint", joined_marks(
        F.col("text"), F.col("fingerprint"), size - half, F.col("next_text"), F.col("next_fingerprint"), taken))
    return edited.select(
        "doc_id", size.cast("long").alias("n_chars"),
        F.sha2(F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), taken)), 256).alias("edited_sha256"),
        written(F.col("fingerprint")).alias("fingerprint"), written(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, compared with that of an edited copy and of the next document."""
    return edited_fingerprints(read_table(spark, folder, "documents"))
