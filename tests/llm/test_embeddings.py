"""Embedding links against comparing every pair."""

from __future__ import annotations

import numpy as np

from mailfold.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, component_id long, links string"


def brute_force(rows):
    usable = {i: np.asarray(v, np.float64) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: set() for i, _ in rows}
    for i, v in usable.items():
        for j, w in usable.items():
            if i != j and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.9:
                links[i].add(j)
    label = {i: i for i in links}
    for _ in links:
        label = {i: min([label[i], *(label[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), label[i]) for i in links}


def test_links_and_components(spark):
    rng = np.random.default_rng(5)
    rows = []
    for size in (1, 2, 3, 5, 40, 80):
        for _ in range(3):
            centre = rng.standard_normal(64)
            rows += [(centre + rng.standard_normal(64) * 0.2).astype(np.float32).tolist() for _ in range(size)]
    chain = rng.standard_normal(64)
    for _ in range(12):  # neighbours are similar, the ends are not
        chain = chain + rng.standard_normal(64) * 0.3
        rows.append(chain.astype(np.float32).tolist())
    rows += [rows[0], rows[0], None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64,
             [1.0, 2.0], [2.0, 4.1], [3.0], [1e-30] * 64, [1e30] * 64]
    rows = list(enumerate(rows))
    expected = brute_force([(i, [x * 1e-30 for x in v] if v and v[0] == 1e30 else v) for i, v in rows])
    table = spark.createDataFrame([(i, v, 0, 3, "x") for i, v in [*rows, rows[5]]], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(table).collect()}
    assert set(got) == set(expected)
    missed = sum(expected[i][0] - got[i][0] for i in got)
    assert all(got[i][0] <= expected[i][0] for i in got)
    assert missed <= 0.002 * sum(n for n, _ in expected.values())
    assert sum(got[i][1] == expected[i][1] for i in got) >= 0.99 * len(got)


def test_sparse_and_lopsided_vectors_share_filters():
    rng = np.random.default_rng(7)
    filters = embeddings.CapFilters(64, 20_000, 0.9)
    for used in (slice(0, 32), slice(32, 64), slice(0, 64, 16), slice(5, 8)):
        one = np.zeros((1000, 64))
        one[:, used] = rng.standard_normal(one[:, used].shape)
        one = embeddings.units(one)
        side = rng.standard_normal(one.shape) * (one != 0)
        side = embeddings.units(side - (side * one).sum(1, keepdims=True) * one)
        other = 0.9 * one + 0.19 ** 0.5 * side
        shared = [len(np.intersect1d(a, b)) for a, b in zip(filters.passed(one), filters.passed(other))]
        assert np.mean(np.array(shared) == 0) < 0.06  # evenly filled vectors of this similarity: 0.03


def test_blocks_of_a_large_filter_count_each_pair_once():
    rng = np.random.default_rng(2)
    vectors = embeddings.units(1 + 0.1 * rng.standard_normal((30, 16)))
    ids, copies, filters = np.arange(30), np.ones(30, int), [np.array([4, 9])] * 30
    sides = ids % 2
    total = np.zeros(30, int)
    for a, b in ((0, 0), (0, 1), (1, 1)):
        rows = np.flatnonzero((sides == a) | (sides == b))
        for here in (4, 9):
            for member, links, _ in embeddings.compare_bucket(ids[rows], copies[rows], vectors[rows],
                                                              [filters[r] for r in rows], here, sides[rows], 0.9):
                total[member] += links
    assert (total == 29).all()


def test_empty_table(spark):
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
