"""Word frequencies by brute force, probabilities that sum to one, and held-out accuracy."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from mailfold.llm import maxent

from .corpora import empty_documents, odd_documents


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_base_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(maxent, "FREQUENT", 50)  # most words take the way of rare ones
    docs = odd_documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter(w for i, t in rows if not held[i] for w in words_of(t))
    n, v = sum(counts.values()), len(counts)
    expected = sorted(((str(i), held[i], len(words_of(t)), sum(w in counts for w in words_of(t)), n,
                        sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words_of(t))) for i, t in rows))
    got = maxent.score_documents(docs).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, pytest.approx(r.base_score)) for r in got) \
        == expected
    assert all(r.score < 0 for r in got)
    assert maxent.score_documents(empty_documents(spark)).count() == 0


def test_context_helps_on_held_out_texts(spark):
    rng = random.Random(8)
    tongues = [[f"{s}{i}{e}" for i in range(40)] for s, e in (("a", "ing"), ("b", "eau"), ("c", "ung"))]
    rows = []
    for i in range(900):
        words = rng.choice(tongues)
        rows.append((i, " ".join(words[min(int(rng.expovariate(0.15)), 39)] for _ in range(60)) + "."))
    got = maxent.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).filter("held_out").collect()
    gain = sum(r.score - r.base_score for r in got) / sum(r.n_tokens for r in got)
    assert len(got) > 80 and gain > 0.25


def test_class_shares_sum_to_one():
    model = maxent.Model(np.array([maxent.word_code(b"the"), maxent.word_code(b"of")]))
    codes = np.array(maxent.Coder()(b"the end of the road is the end. ") * 20)
    model.learn(codes)
    shares = np.exp(model.log_shares(model.features(codes, model.classes(codes))))
    assert np.allclose(shares.sum(1), 1, atol=1e-5)


def test_word_two_back_foretells_the_next():
    rng = random.Random(3)

    def codes(n):
        words = []
        for _ in range(n):
            opening = rng.randrange(60)  # all openings end alike, so that only the word itself tells what closes
            words += [f"o{opening}ab", f"m{rng.randrange(60)}ab", f"c{rng.randrange(60)}" + ("ing", "eau")[opening % 2]]
        return np.array(maxent.Coder()(" ".join(words).encode()))

    model = maxent.Model(np.array([], np.int64))
    model.learn(codes(20_000))
    unseen = codes(2_000)
    closings = model.score(unseen, model.classes(unseen))[2:-1:3]
    assert closings.mean() > math.log10(0.8)


def test_contexts_grow_with_the_vocabulary():
    assert [maxent.context_bits(n) for n in (0, 60_000, 1_000_000, 10**9)] == [12, 12, 14, 19]
    model = maxent.Model(np.array([], np.int64), bits=16)
    codes = np.array(maxent.Coder()(" ".join(f"w{i}ing" for i in range(20_000)).encode()))
    first, _, pair = model.features(codes, model.classes(codes)).astype(int).T
    assert len(set(first)) > 15_000 and first.max() < 1 << 16 and pair.min() >= 2 << 16
    model.learn(codes)
    assert model.met.sum() == maxent.KINDS * len(codes)


def test_contexts_that_one_task_met_keep_their_weight(spark):
    coder = maxent.Coder()
    texts = ["startest thenceeau " * 3000] + [f"other{i}ing plain{i}ung " * 3000 for i in range(7)]
    coded = spark.createDataFrame([(i, bytearray(np.array(coder(t.encode()), np.int64).tobytes())) for i, t in enumerate(texts)],
                                  "doc_id long, codes binary").repartition(8, "doc_id")
    model = maxent.train(coded, np.array([], np.int64), rounds=1)
    seen = np.array(coder(b"startest thenceeau " * 3))  # the last word has the same three contexts as in training
    assert model.score(seen, model.classes(seen))[5] > math.log10(0.8)
    untouched = maxent.train(coded.limit(0), np.array([], np.int64))
    assert not untouched.weights.any()
