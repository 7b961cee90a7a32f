"""All stages of the corpus pipeline in turn, and the language comparison of its first one.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from logyard.llm import byte_pairs, quality_rules

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, `a.b` int, size int"


def _text(rng, n):
    """Text with as many common English words as usual, and others of its own."""
    common = quality_rules.COMMON_WORDS["en"]
    return " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choice("abcdefghij") for _ in range(6))
                    for _ in range(n))


def _saved(spark, folder, texts, items):
    docs = [(i, text, "en", "x", None if text is None else len(text), 7, 8) for i, text in texts]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_takes_effect(spark, scratch):
    rng = random.Random(21)
    clean, copied, secret, item = (_text(rng, 120) for _ in range(4))
    texts = [(1, clean), (2, copied), (3, copied), (4, copied + " end"), (5, f"{secret} password=abcdefgh1 {secret[:40]}"),
             (6, f"{_text(rng, 60)} {item}"), (7, None), (8, ""), (9, "too short"), (10, "over and over again " * 40)]
    _saved(spark, scratch, texts, [(1, item), (2, None)])
    got = corpus_pipeline.run(spark, scratch)
    assert {"doc_id", "a.b", "size", "token_ids"} <= set(got.columns)
    codec = byte_pairs.BytePairCodec(byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY_FILE)))
    decoded = {row.doc_id: codec.decode(np.array(row.token_ids, np.int32)).decode() for row in got.collect()}
    assert decoded == {1: clean, 2: copied, 5: f"{secret} [secret] {secret[:40]}"}


def test_empty_tables_pass_every_stage(spark, scratch):
    _saved(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_texts_unlike_their_language_are_rejected(spark):
    rng = random.Random(22)
    texts = [_text(rng, 200) for _ in range(20)]
    strange = " ".join(f"{rng.randrange(10 ** 6)}" for _ in range(200))
    docs = spark.createDataFrame([*((i, text, "en") for i, text in enumerate(texts)), (50, strange, "en"), (51, strange, "xx"),
                                  (52, " ".join(strange.split()[:25]), "en")], "doc_id bigint, text string, lang string")
    got = {row.doc_id: row for row in quality_rules.judged(docs).collect()}
    assert [i for i, row in got.items() if not row.kept] == [50] and not got[50].base_failed
    assert got[50].character_distance > quality_rules.MAX_CHARACTER_DISTANCE


def test_divergence_of_known_histograms(spark):
    rows = [([1.0, 0.0], [0.0, 1.0]), ([0.5, 0.5], [0.5, 0.5]), ([1.0, 0.0], [0.5, 0.5])]
    got = spark.createDataFrame(rows, "p array<double>, q array<double>").select(quality_rules.divergence("p", "q"))
    # The last: half of log2(4/3) + log2(2/3) / 2 + 1 / 2, and its root.
    assert [row[0] for row in got.collect()] == pytest.approx([1.0, 0.0, 0.5579230452841438])
