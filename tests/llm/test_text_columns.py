"""Spans in texts against plain Python, and the time that very long texts take.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from logyard.llm import secret_scan, text_columns


@pytest.fixture(params=[3, 200])
def block(request, monkeypatch):
    monkeypatch.setattr(text_columns, "BLOCK", request.param)


def test_spans_match_plain_python(spark, block):
    rng = random.Random(3)
    texts = ["", "a", "bbb", "aé", *("".join(rng.choice("aab é\n\U0001f600") for _ in range(rng.randrange(60))) for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    ones, others = (text_columns.match_spans(F.col("text"), pattern) for pattern in ("a+", "[ab]é| b"))
    got = docs.select("id", ones.alias("ones"), others.alias("others")).select(
        "*", text_columns.overlapping(F.col("ones"), F.col("others")).alias("met")).collect()
    for row in got:
        want = [[(*m.span(), m.group()) for m in re.finditer(pattern, texts[row.id])] for pattern in ("a+", "[ab]é| b")]
        assert [[tuple(x) for x in spans] for spans in (row.ones, row.others)] == want
        assert row.met == [any(c < b and a < d for c, d, _ in want[1]) for a, b, _ in want[0]]


def test_replaced_spans_match_plain_python(spark, block):
    rng = random.Random(4)
    rows, want = [], {}
    for i in range(80):
        text = "".join(rng.choice("abcdé\U0001f600") for _ in range(rng.randrange(1, 50)))
        starts = sorted(rng.randrange(len(text)) for _ in range(rng.randrange(12)))
        spans = sorted((start, rng.randrange(start, min(len(text), start + 6)) + 1) for start in starts)
        made, at = "", 0
        for start, end in spans:
            if start >= at:
                made += text[at:start] + "#"
            at = max(at, end)
        rows.append((i, text, spans))
        want[i] = made + text[at:]
    docs = spark.createDataFrame(rows, "id int, text string, spans array<struct<start: int, end: int>>")
    made = docs.select("id", text_columns.replace_spans(F.col("text"), F.col("spans"), "#").alias("made"))
    assert {r.id: r.made for r in made.collect()} == want


def test_a_long_list_of_checksums_takes_time_in_proportion(spark):
    rng = random.Random(5)
    lines = [f"{rng.getrandbits(128):032x}  file{i}\n" for i in range(40_000)]
    took = []
    for n in (500, 10_000, 40_000):
        docs = spark.createDataFrame([(1, "".join(lines[:n]))], "doc_id int, text string")
        start = time.perf_counter()
        masked = secret_scan.without_secrets(docs).first().text
        took.append(time.perf_counter() - start)
        assert masked == "".join(f"[secret]  file{i}\n" for i in range(n))
    assert took[2] < 9 * took[1], took
