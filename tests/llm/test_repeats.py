"""Removed bytes against looking up every fifty-byte string."""

from __future__ import annotations

import hashlib
import random

import pytest

from mailfold.llm import repeats

from .corpora import empty_documents, invented_text, odd_documents


def brute_force(docs):
    first = {}
    for i, t in docs:
        for k in range(len(t) - 49):
            first[t[k:k + 50]] = min(i, first.get(t[k:k + 50], i))
    out = []
    for i, t in docs:
        gone = bytearray(len(t))
        for k in range(len(t) - 49):
            if first[t[k:k + 50]] < i:
                gone[k:k + 50] = b"\x01" * 50
        kept = bytes(c for c, g in zip(t, gone) if not g)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def check(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect() if r.doc_id is not None]
    got = repeats.remove_repeats(docs).filter("doc_id is not null")
    assert sorted(tuple(r) for r in got.drop("kept").collect()) == brute_force(rows)


@pytest.mark.parametrize("run", [repeats.RUN, 40])
def test_passages_edges_and_runs(spark, monkeypatch, run):
    monkeypatch.setattr(repeats, "RUN", run)  # short runs leave more to the sort
    rng = random.Random(4)
    shared = [invented_text(rng, 60) for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 5)):
            s = rng.choice(shared)
            a = rng.randint(0, len(s) - 60)
            parts += [s[a:a + rng.choice([49, 50, 51, 80, 400])], invented_text(rng, rng.randint(0, 12))]
        texts.append(rng.choice(["", " "]).join(parts))
    texts += ["a" * 49, "a" * 50, "a" * 51, "b" + "a" * 300 + "b", "ab" * 90, "ba" * 40, "é" * 30, "x" + "é" * 40]
    rng.shuffle(texts)
    check(odd_documents(spark, texts))
    assert repeats.remove_repeats(empty_documents(spark)).count() == 0


def test_regions_cover_all_windows_across_blocks(monkeypatch):
    text = invented_text(random.Random(1), 400).encode()
    monkeypatch.setattr(repeats, "BLOCK", 101)
    spans = [(at + a, at + b) for at, _, first, last, *_ in repeats._blocks(text) for a, b in zip(first, last)]
    assert [i for a, b in spans for i in range(a, b + 1)] == list(range(len(text) - 49))
