"""Chat records of many layouts, formatted with one template.

Each record's layout is recognised by a fingerprint: the hash of the nested
field paths that it fills. A fingerprint selects a declarative mapping, which
turns the record into canonical turns. Turns are then written as

    <|im_start|>ROLE<|im_sep|>TEXT<|im_end|>

with ``<|`` in roles and texts escaped, so that no text can end its own turn
and the exact texts can be read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logyard.llm.tables import quoted
from logyard.llm.text_columns import let

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"

#: Layouts: either a list of turns with the fields of role and text, or the
#: fields that hold one turn each, with their roles, in order.
LAYOUTS = [
    {"turns": "messages", "role": "role", "text": "content"},
    {"turns": "conversations", "role": "from", "text": "value"},
    {"turns": "dialogue", "role": "speaker", "text": "text"},
    {"fields": [("prompt", "user"), ("completion", "assistant")]},
    {"fields": [("prompt", "user"), ("response", "assistant")]},
    {"fields": [("system", "system"), ("prompt", "user"), ("response", "assistant")]},
    {"fields": [("question", "user"), ("answer", "assistant")]},
    {"fields": [("instruction", "user"), ("output", "assistant")]},
    {"fields": [("instruction", "user"), ("input", "user"), ("output", "assistant")]},
]
#: Other names of the canonical roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _paths(layout: dict) -> list[str]:
    if "turns" in layout:
        return [f"{layout['turns']}[].{layout[part]}" for part in ("role", "text")]
    return [name for name, _ in layout["fields"]]


def _print_of(paths: list[str]) -> str:
    return hashlib.md5(",".join(sorted(paths)).encode()).hexdigest()


def _filled(schema: T.StructType, path: str) -> Column | None:
    """Whether a record fills a path; None where the table lacks it."""
    top, _, inner = path.partition("[].")
    if top not in schema.names:
        return None
    kind = schema[top].dataType
    if not inner:
        return F.col(top).isNotNull() if isinstance(kind, T.StringType) else None
    if not isinstance(kind, T.ArrayType) or not isinstance(kind.elementType, T.StructType) \
            or inner not in kind.elementType.names:
        return None
    return F.size(top) > 0


def fingerprint(schema: T.StructType) -> Column:
    """The hash of the known field paths that a record fills; other fields don't count."""
    known = sorted({path for layout in LAYOUTS for path in _paths(layout)})
    filled = {path: _filled(schema, path) for path in known}
    names = [F.when(test, F.lit(path)) for path, test in filled.items() if test is not None]
    return F.md5(F.concat_ws(",", *names))


def _turn(role: Column, text: Column) -> Column:
    role = F.coalesce(role, F.lit(""))
    for name, canonical in ROLE_NAMES.items():
        role = F.when(role == name, F.lit(canonical)).otherwise(role)
    return F.struct(role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def canonical_turns(records: DataFrame) -> DataFrame:
    """``records`` with ``turns``, an array of ``role`` and ``text``, in place of any such
    column; null for a record of unknown layout. Null roles and texts become empty."""
    def chosen(found: Column) -> Column:
        turns = F.lit(None).cast("array<struct<role: string, text: string>>")
        for layout in LAYOUTS:
            if any(_filled(records.schema, path) is None for path in _paths(layout)):
                continue
            fits = found == _print_of(_paths(layout))
            if "turns" in layout:
                made = F.transform(layout["turns"], lambda turn: _turn(turn[layout["role"]], turn[layout["text"]]))
                # A record with an empty list and nothing else is a conversation without turns.
                fits |= (found == _print_of([])) & F.col(layout["turns"]).isNotNull()
            else:
                made = F.array(*[_turn(F.lit(role), F.col(name)) for name, role in layout["fields"]])
            turns = F.when(fits, made).otherwise(turns)
        return turns

    return records.select(*_others(records, "turns"), let(fingerprint(records.schema), chosen).alias("turns"))


def _others(records: DataFrame, *replaced: str) -> list[Column]:
    """The columns of ``records`` but for those replaced by new ones."""
    return [F.col(quoted(name)) for name in records.columns if name.lower() not in replaced]


def escaped(text: Column) -> Column:
    """``text`` with a backslash more between ``<`` and ``|`` wherever they meet."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def formatted(records: DataFrame) -> DataFrame:
    """``records`` with ``formatted``, the whole conversation as one string, and
    ``learned``, the loss mask: per turn the characters (``start``, ``end``,
    counted within the turn) that a model learns to write, null for none.

    A record of unknown layout gets nulls, one without turns an empty string. Columns
    ``formatted`` and ``learned`` of the input are replaced, and ``turns`` is left out.
    """
    def written(turn: Column) -> Column:
        return F.concat(F.lit(START), escaped(turn["role"]), F.lit(MIDDLE), escaped(turn["text"]), F.lit(END))

    def mask(turn: Column) -> Column:
        start = F.char_length(escaped(turn["role"])) + len(START + MIDDLE)
        return F.when(turn["role"] == LEARNED_ROLE, F.struct(
            start.alias("start"), (start + F.char_length(escaped(turn["text"]))).alias("end")))

    made = canonical_turns(records)
    return made.select(*_others(made, "turns", "formatted", "learned"), F.array_join(F.transform("turns", written), "").alias("formatted"),
                       F.transform("turns", mask).alias("learned"))


def read_back(text: Column, learned: Column) -> tuple[Column, Column]:
    """The turns (``role``, ``text``) of a formatted conversation, and the texts
    under its loss mask."""
    pieces = F.split(text, r"<\|im_end\|>")
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)
    turns = F.transform(pieces, lambda piece: F.struct(
        unescaped(F.substring(F.substring_index(piece, MIDDLE, 1), len(START) + 1, 2 ** 31 - 1)).alias("role"),
        unescaped(F.substring_index(piece, MIDDLE, -1)).alias("text")))
    under = F.zip_with(pieces, learned, lambda piece, span: F.when(span.isNotNull(), unescaped(
        F.substring(piece, span["start"] + 1, span["end"] - span["start"]))))
    return turns, F.filter(under, lambda part: part.isNotNull())


def records_from_turns(rows: DataFrame) -> DataFrame:
    """One record per conversation from rows (``conv_id``, ``turn``, ``role``,
    ``text``), ordered by turn, then role and text; repeated rows stay."""
    turns = F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))))
    return rows.groupBy("conv_id").agg(turns.alias("messages"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows by turn, read the result back, and
    return per conversation the digests of its turns and of the learned texts."""
    made = formatted(records_from_turns(rows))
    turns, learned = read_back(F.col("formatted"), F.col("learned"))
    read = made.select("conv_id", "formatted", turns.alias("turns"), F.array_join(learned, "").alias("text"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.char_length("text").cast("long").alias("loss_chars"), F.sha2("text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
