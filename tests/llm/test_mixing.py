"""Water-filling against the plain loop, and the words that a mix takes."""

from __future__ import annotations

from collections import defaultdict

import pytest

from mailfold.llm import mixing

from .corpora import empty_documents, invented_text, odd_documents


def plain_targets(sizes, weights, total, cap):
    target, open_sources, left = {}, set(sizes), total
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        over = [s for s in open_sources if level * weights[s] > cap * sizes[s]]
        if not over:
            target |= {s: level * weights[s] for s in open_sources}
            break
        for s in over:
            target[s] = cap * sizes[s]
            left -= target[s]
            open_sources.discard(s)
    return target


def check(rows, order):
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += r["size"]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    expected = plain_targets(dict(sizes), weights, 1.5 * sum(sizes.values()), 2)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.target == pytest.approx(expected[r.source]) and r.source_size == sizes[r.source]
        assert r.taken == r.copies * r["size"] <= 2 * r["size"]
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r["size"])
    for s, t in expected.items():
        assert abs(taken[s] - t) <= largest[s] / 2 + 1e-6


def test_targets_and_taken_words(spark):
    import random

    rng = random.Random(1)
    rows = [(i, invented_text(rng, rng.randint(1, 60)), ("a", "a", "a", "b", "ü", "c", None, "😀", "")[i % 9])
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_report(docs).collect()
    assert len(got) == 400
    check(got, ["", "a", "b", "c", "ü", "😀", None])
    again = {r.doc_id: r.taken for r in mixing.mix_report(docs.repartition(3)).collect()}
    assert again == {r.doc_id: r.taken for r in got}
    mixed = mixing.mix_documents(docs).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in mixed} == {r.doc_id: r.copies for r in got if r.copies}


def test_odd_and_empty_documents(spark):
    docs = odd_documents(spark)
    rows = mixing.mix_report(docs).collect()
    assert len(rows) == docs.count()
    assert mixing.mix_documents(docs).schema.simpleString() == docs.schema.simpleString()
    assert mixing.mix_documents(docs).count() == sum(r.copies for r in rows)
    assert mixing.mix_report(empty_documents(spark)).count() == 0
