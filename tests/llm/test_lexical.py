"""Ranked word search against scores worked out document by document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from mailfold.llm import lexical

from .corpora import empty_documents, odd_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(WORD.findall((text or "").translate(SMALL)))


def brute_force(docs, queries, k):
    counted = [(doc, terms(text)) for doc, text in docs]
    n_docs, total = sum(1 for _, t in counted if t), sum(t.total() for _, t in counted)
    held = Counter(w for _, t in counted for w in t)
    out = {}
    for name in {q for q, _ in queries}:
        asked = set().union(*(terms(text) for q, text in queries if q == name))
        scores = []
        for doc, t in counted:
            m = 10 + 90 * t.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 8 * m))
                        for w in asked if w in t)
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        for rank, (score, missing, doc) in enumerate(sorted(scores)[:k], 1):
            out[name, rank] = (None if missing else doc, -score)
    return out


@pytest.mark.parametrize("shard_docs, block", [(1 << 14, 5000), (7, 2)])
def test_ranks_equal_brute_force(spark, monkeypatch, shard_docs, block):
    monkeypatch.setattr(lexical, "SHARD_DOCS", shard_docs)
    monkeypatch.setattr(lexical, "BLOCK_QUERIES", block)
    monkeypatch.setattr(lexical, "FIRST_READ", 1)
    docs = odd_documents(spark, ["a b c d e", "A-b_c", "b", "a b", "ab cd e1 É é"] * 3).repartition(3)
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    queries = [(i, text) for i, (_, text) in enumerate(rows[:20])] + [(90, "a B"), (90, "c"), (91, None), (92, "..."), (93, "zzzz"), (90, "a B")]
    table = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, score long")
    found = {(r.item_id, r.rank): (r.doc_id, r.score) for r in lexical.search(docs, table, k=4).collect()}
    assert found == brute_force(rows, queries, 4)


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical.search(empty_documents(spark), table).count() == 0
    assert lexical.search(odd_documents(spark), table.limit(0)).count() == 0
