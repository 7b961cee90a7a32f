"""Column expressions over whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Array values handled together where each step copies what is there already.
BLOCK = 200


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text between ASCII white space; none for an empty text."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def count_characters(text: Column, pattern: str) -> Column:
    """How many characters the matches of ``pattern`` cover."""
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))).cast("long")


def _blocks(values: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` values."""
    last = F.greatest(F.floor((F.size(values) - 1) / BLOCK), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(values, i * BLOCK + 1, BLOCK))


def running(values: Column, none: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each integer of an array, all those before it merged; ``none`` for the first.
    ``merge`` is associative, and merging with ``none`` changes nothing.

    Each step that adds to an array copies it, so this goes by blocks.
    """
    empty = F.expr("cast(array() as array<int>)")

    def scanned(items: Column, first: Column) -> Column:
        return F.aggregate(items, F.struct(first.alias("now"), empty.alias("before")), lambda state, x: F.struct(
            merge(state["now"], x).alias("now"), F.array_append(state["before"], state["now"]).alias("before")),
            lambda state: state["before"])

    def joined(blocks: Column) -> Column:
        merged = F.transform(blocks, lambda block: F.aggregate(block, none, merge))
        return F.flatten(F.zip_with(blocks, scanned(merged, none), scanned))

    return let(_blocks(values), joined)


def match_spans(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` as ``start``, ``end`` (characters, end exclusive)
    and ``found``, in text order."""
    none = F.expr("cast(array() as array<struct<start: int, end: int, found: string>>)")

    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda x: x["gap"] + x["size"]), F.lit(0), lambda x, y: x + y)
        return F.zip_with(parts, ends, lambda x, at: F.struct(
            (at + x["gap"]).alias("start"), (at + x["gap"] + x["size"]).alias("end"), x["found"].alias("found")))

    def walked(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(found))
        return let(F.zip_with(gaps, found, lambda gap, match: F.struct(
            F.char_length(gap).alias("gap"), F.char_length(match).alias("size"), match.alias("found"))), placed)

    return F.when(F.regexp_like(text, F.lit(pattern)),
                  let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), walked)).otherwise(none)


def overlapping(spans: Column, others: Column) -> Column:
    """For each of ``spans``, whether it overlaps any of the ``others``. Both are arrays
    of non-empty spans (``start``, ``end``); the first is in text order without overlaps."""
    far = F.lit(2 ** 31 - 1)

    def marked(every: Column) -> Column:
        reached = running(F.transform(every, lambda x: F.when(x["other"], x["end"]).otherwise(0)),
                          F.lit(0), lambda x, y: F.greatest(x, y))
        coming = F.reverse(running(F.reverse(F.transform(
            every, lambda x: F.when(x["other"], x["start"]).otherwise(far))), far, lambda x, y: F.least(x, y)))
        met = F.zip_with(every, F.arrays_zip(reached.alias("reached"), coming.alias("coming")), lambda x, near: F.struct(
            x["other"].alias("other"), ((near["reached"] > x["start"]) | (near["coming"] < x["end"])).alias("met")))
        return F.transform(F.filter(met, lambda x: ~x["other"]), lambda x: x["met"])

    def of(array: Column, other: bool) -> Column:
        return F.transform(array, lambda x: F.struct(
            x["start"].alias("start"), x["end"].alias("end"), F.lit(other).alias("other")))

    return let(F.array_sort(F.concat(of(spans, False), of(others, True))), marked)


def replace_spans(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with every one of the ``spans`` (``start``, ``end``, by start) replaced
    by ``mark``, and those that overlap by a single one."""
    end = F.char_length(text)
    closed = F.concat(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))),
                      F.array(F.struct(end.alias("start"), end.alias("end"))))

    def kept(spans: Column) -> Column:
        reached = running(F.transform(spans, lambda x: x["end"]), F.lit(0), lambda x, y: F.greatest(x, y))
        return F.filter(F.zip_with(spans, reached, lambda x, at: F.struct(
            at.alias("start"), x["start"].alias("end"))), lambda x: x["start"] <= x["end"])

    def cut(block: Column) -> Column:
        # Characters are counted from a string's start, so each block is cut out first.
        start = block[0]["start"]
        part = F.substring(text, start + 1, F.element_at(block, -1)["end"] - start)
        return F.array_join(let(part, lambda part: F.transform(block, lambda x: F.substring(
            part, x["start"] - start + 1, x["end"] - x["start"]))), mark)

    return F.array_join(F.transform(let(let(closed, kept), _blocks), cut), mark)
