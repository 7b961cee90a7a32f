"""Ranked search against scores worked out one by one, on invented texts."""

import math
import random
import re

import pytest

from logyard.llm import lexical_search


def _expected(docs, items):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    texts = [terms(text) for text in docs]
    n_docs, length = sum(map(bool, texts)), sum(map(len, texts))
    rows = []
    for item, text in items:
        scores = []
        for doc_id, words in enumerate(texts):
            m = 10 + 90 * len(words) * n_docs // length
            score = 0
            for term in set(terms(text)):
                df = sum(term in other for other in texts)
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += w * (1_000_000_000 * words.count(term) // (1000 * words.count(term) + 8 * m))
            scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1) if score < 0]
    return sorted(rows)


@pytest.mark.parametrize("bucket, query_bytes", [(4_096, 10 ** 6), (7, 300)])
def test_best_documents_match_all_scores(spark, monkeypatch, bucket, query_bytes):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    rng = random.Random(4)
    pool = [f"{part}{i}" for i in range(60) for part in ("Saw", "mühle", "漢")]
    weights = [1 / (i + 1) for i in range(len(pool))]
    docs = [rng.choice(" -_\n").join(rng.choices(pool, weights, k=rng.randrange(1, 90))) for _ in range(150)]
    docs += [None, "", " -- ", "only here"] + [docs[3]] * 14 + ["saw0 " * 3_000]
    items = [(i, " ".join(rng.choices(pool, k=12))) for i in range(25)] + [
        (90, None), (91, ""), (92, docs[3]), (93, "unknown"), (94, "ONLY, here!"), (95, "saw0 saw0")]
    table = spark.createDataFrame([(i, text, 0.5, [1]) for i, text in enumerate(docs)],
                                  "doc_id bigint, text string, score double, terms array<int>").repartition(3)
    got = lexical_search.best_documents(table, spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(map(tuple, got.collect())) == _expected(docs, items)


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "tree"), (1, "tree"), (1, "tree"), (2, "log")], "doc_id bigint, text string")
    items = spark.createDataFrame([(None, "log"), (5, "tree"), (5, "tree saw")], "item_id bigint, text string")
    got = {(r.item_id, r.rank, r.doc_id) for r in lexical_search.best_documents(docs, items).collect()}
    assert got == {(None, 1, 2), (5, 1, 1), (5, 2, 1), (5, 3, None)}
    assert lexical_search.best_documents(docs.where("false"), items).count() == 0
    assert lexical_search.best_documents(docs, items.where("false")).count() == 0
