"""Fingerprints against windows taken one by one, on invented texts."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from logyard.llm import fingerprints

GRAM, WINDOW = fingerprints.GRAM, fingerprints.WINDOW


def _texts():
    rng = random.Random(7)
    texts = ["".join(rng.choice(letters) for _ in range(size)) for letters in ("ab", "abcdefgh é漢\U0001f600")
             for size in [*range(0, 60, 3), 300, 301]]
    return texts + ["a" * 90, None, "", texts[-1], texts[-1]]


def _marks(hashes):
    """The rightmost smallest hash of every window."""
    found = []
    for at in range(max(1, len(hashes) - WINDOW + 1)):
        window = hashes[at:at + WINDOW]
        least = min(range(len(window)), key=lambda i: (window[i], -i)) + at
        if least not in found:
            found.append(least)
    return [(hashes[at], at) for at in found]


def _hashes(spark, texts):
    """The 32-bit hash of every run of characters of some texts."""
    runs = sorted({text[i:i + GRAM] for text in texts for i in range(max(1, len(text) - GRAM + 1))})
    rows = spark.createDataFrame(list(enumerate(runs)), "n int, run string").select(
        "run", F.shiftright(F.xxhash64(F.encode("run", "UTF-32")), 32).alias("hash")).collect()
    known = {r.run: r.hash for r in rows}
    return lambda text: [known[text[i:i + GRAM]] for i in range(max(1, len(text) - GRAM + 1))]


@pytest.mark.parametrize("stretch", [500, 4])
def test_fingerprints_match_windows_taken_one_by_one(spark, monkeypatch, stretch):
    monkeypatch.setattr(fingerprints, "STRETCH", stretch)
    texts = _texts()
    docs = spark.createDataFrame([(i * i, text, "x", 1) for i, text in enumerate(texts)],
                                 "doc_id bigint, text string, fingerprint string, id int")
    plain = [text or "" for text in texts]
    edited = [text[:len(text) - len(text) // 2] + plain[i - 1][:len(text) // 2] for i, text in enumerate(plain)]
    hashes = _hashes(spark, plain + edited)
    write = lambda marks: " ".join(f"{value - 1 & 0xFFFFFFFF:X}@{at}" for value, at in marks)

    def near(a, b):
        a, b = ({value for value, _ in marks} for marks in (a, b))
        return len(a & b) / len(a | b)

    rows = fingerprints.edited_fingerprints(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        i = round(row.doc_id ** 0.5)
        own, changed, following = (_marks(hashes(text)) for text in (plain[i], edited[i], plain[i - 1]))
        assert row[1:] == (len(plain[i]), hashlib.sha256(edited[i].encode()).hexdigest(), write(own), write(changed),
                           near(own, changed), near(own, following)), (i, plain[i])


def test_shared_passages_share_a_mark(spark):
    rng = random.Random(1)
    draw = lambda size: "".join(rng.choice("abcdefgh ") for _ in range(size))
    pairs = [(draw(rng.randrange(200)) + shared + draw(rng.randrange(200)), draw(rng.randrange(200)) + shared + draw(50))
             for shared in (draw(fingerprints.SPAN) for _ in range(200))]
    near = fingerprints.likeness(fingerprints.marks(F.col("a")), fingerprints.marks(F.col("b")))
    assert spark.createDataFrame(pairs, "a string, b string").where(near == 0).count() == 0


def test_odd_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "c"), (5, "b"), (5, "a"), (9, None), (None, "d")], "doc_id bigint, text string")
    got = [(r.doc_id, r.text, r.next_text) for r in fingerprints.with_next(docs).collect()]
    assert sorted(got, key=str) == sorted([(9, "", "a"), (5, "a", "b"), (5, "b", "c"), (None, "c", "d"), (None, "d", "")], key=str)
    assert fingerprints.edited_fingerprints(docs.where("false")).count() == 0
    assert [r.next_text for r in fingerprints.with_next(docs.where("doc_id = 9")).collect()] == [""]
