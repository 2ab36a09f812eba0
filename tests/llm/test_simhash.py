"""SimHash groups against comparing every pair of fingerprints."""

from __future__ import annotations

import random
import re

import xxhash

from mailfold.llm import simhash

from .corpora import empty_documents, odd_documents


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 2 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints_and_groups_of_odd_documents(spark):
    docs = odd_documents(spark)
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect() if r.doc_id is not None}
    expected = components(prints)
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r.doc_id is not None:
            assert r.fingerprint & (2 ** 64 - 1) == prints[r.doc_id]
            assert r.component_id == expected[r.doc_id]
    assert simhash.near_duplicates(empty_documents(spark)).count() == 0


def _linked(spark, values):
    signed = [v - 2 ** 64 if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    by_value = {v & (2 ** 64 - 1): {v & (2 ** 64 - 1)} for v in signed}
    for a, b in links:
        a, b = a & (2 ** 64 - 1), b & (2 ** 64 - 1)
        assert (a ^ b).bit_count() <= 2
        if by_value[a] is not by_value[b]:
            by_value[a] |= by_value[b]
            for v in by_value[a]:
                by_value[v] = by_value[a]
    return {v: min(g) for v, g in by_value.items()}


def test_links_of_spread_and_crowded_fingerprints(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(30)]
    values = set(centres)
    for c in centres:
        for _ in range(6):
            values.add(c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    crowd = rng.getrandbits(64)  # a bucket of hundreds: all flips of up to two bits of one quarter
    values |= {crowd ^ 1 << a ^ 1 << b for a in range(24) for b in range(24)}
    found = _linked(spark, sorted(values))
    labels = components({v: v for v in values})
    assert found == labels


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = simhash.keep_one_per_group(docs)
    groups = {r.component_id for r in simhash.near_duplicates(docs.filter("doc_id is not null")).collect()}
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(groups)
    assert ids.count(None) == 1
    assert kept.schema.simpleString() == docs.schema.simpleString()


def test_unrelated_texts_of_one_id_stay(spark):
    rng = random.Random(11)
    texts = [" ".join(str(rng.random()) for _ in range(40)) for _ in range(10)]
    rows = [(7 if i < 5 else i, t) for i, t in enumerate(texts)] + [(3, texts[0]), (7, texts[1]), (9, None), (9, "")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text or "" for r in kept) == sorted([*texts, ""])
    assert [r.doc_id for r in kept if r.text == texts[0]] == [3]
