"""Spelling variants against plain Python on invented words."""

import random
import re
import zlib
from collections import Counter

import pytest

from logyard.llm import spelling_variants

DOCS = "doc_id bigint, text string, word string, n string, form string"


def _expected(texts):
    counts = Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            draw = zlib.crc32(f"{doc_id}:{word}".encode())
            if draw % 199 == 0:
                word = word[:draw % len(word)] + word[draw % len(word) + 1:]
            counts[word] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}

    def cut(word):
        return {word[:i] + word[i + 1:] for i in range(len(word))}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return a in cut(b) or b in cut(a)

    rows = {}
    for word, n in counts.items():
        close = sorted((-counts[other], other) for other in counts if abs(len(other) - len(word)) < 2 and near(word, other))
        form = close[0][1] if close and -close[0][0] >= 5 * n else None
        rows[word] = (form, n, len(close), counts.get(form))

    def root(word):
        return root(rows[word][0]) if rows[word][0] else word

    return {word: (form, root(word), *rest) for word, (form, *rest) in rows.items()}


def _texts(rng):
    """Words of few letters, so that many are one edit apart, some far more frequent than others."""
    stems = ["".join(rng.choice("abé") for _ in range(rng.randrange(5, 10))) for _ in range(260)] + ["x" * 700, "x" * 701]
    draws = rng.choices(stems, [5 ** rng.randrange(5) for _ in stems], k=14_000) + stems * 5
    draws += ["riverbend"] * 300 + ["rivrbend"] * 40 + ["rivrbent"] * 6
    rng.shuffle(draws)
    texts = [rng.choice(" ,\n-9").join(draws[i:i + 40]) for i in range(0, len(draws), 40)]
    return texts + [None, "", " 12 ", "ÀÉÎÕÜß " * 6, "STRAßen straßen Straßen STRASSEN " * 5]


@pytest.mark.parametrize("block_letters", [40_000, 60])
def test_variants_match_brute_force(spark, monkeypatch, block_letters):
    monkeypatch.setattr(spelling_variants, "BLOCK_LETTERS", block_letters)
    monkeypatch.setattr(spelling_variants, "HELD_LETTERS", 3_000)
    texts = _texts(random.Random(3))
    docs = spark.createDataFrame([(i, text, "x", "y", "z") for i, text in enumerate(texts)], DOCS)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants.spelling_variants(docs).collect()}
    want = _expected(texts)
    assert got == want
    assert any(root != form for form, root, *_ in want.values() if form)


def test_no_words(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "short")], "doc_id bigint, text string")
    assert spelling_variants.spelling_variants(docs).count() == 0
    assert spelling_variants.spelling_variants(docs.where("false")).count() == 0
