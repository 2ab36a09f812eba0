"""Licence scans against comparing every line with every template."""

from __future__ import annotations

import re

import pytest

from mailfold.llm import licences

from .corpora import empty_documents, odd_documents


def brute_force(text):
    """Lines, the whole text and every window as long as a template; of those that overlap, the most similar counts."""
    lines = [re.findall(r"[^\W_]+", line.lower()) for line in (text or "").split("\n")]
    words, spans, at = sum(lines, []), set(), 0
    for line in lines:
        spans.add((at, at + len(line)))
        at += len(line)
    found = []
    for licence, notices in licences.TEMPLATES.items():
        for notice in notices:
            own = licences.template_words(notice)
            other = set(zip(own, own[1:]))
            for a, b in spans | {(0, at)} | {(a, a + len(own)) for a in range(at - len(own) + 1)}:
                grams = set(zip(words[a:b], words[a + 1:b]))
                dice = 2 * len(grams & other) / (len(grams) + len(other))
                if dice >= licences.THRESHOLD:
                    found.append((dice, b - a, licence, a, b))
    kept, best = [], {}
    for dice, _, licence, a, b in sorted(found, reverse=True):
        if all(b <= c or d <= a for c, d in kept):
            kept.append((a, b))
            best[licence] = max(dice, best.get(licence, 0))
    return best


def test_notices_and_near_notices(spark):
    notices = [n for group in licences.TEMPLATES.values() for n in group]
    texts = [*notices, *(n.upper() + "!!" for n in notices), *(" ".join(n.split()[1:]) for n in notices),
             *("so: " + n.replace(" the ", " THE  new ") for n in notices), "the license\nof a licence", "x\n".join(notices)]
    docs = odd_documents(spark, texts)
    expected = {(r.doc_id, k): v for r in docs.collect() for k, v in brute_force(r.text).items()}
    got = {(r.doc_id, r.licence): r.similarity for r in licences.scan_licences(docs).collect()}
    assert got == {k: pytest.approx(v) for k, v in expected.items()}
    assert len(got) > 60
    assert licences.scan_licences(empty_documents(spark)).count() == 0


def test_a_notice_names_one_licence(spark):
    texts = [f"This work is licensed under the GNU {name} License, version {n}."
             for name, n in (("General Public", 3), ("General Public", 2), ("Lesser General Public", 3))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.doc_id, r.licence) for r in licences.scan_licences(docs).orderBy("doc_id", "licence").collect()]
    assert got == [(0, "GPL-3.0"), (1, "GPL-2.0"), (2, "LGPL-3.0")]


def test_wrapped_enclosed_and_full_texts(spark):
    apache = licences.TEMPLATES["Apache-2.0"][1].split()
    header = "/*\n" + "\n".join(" * " + " ".join(apache[i:i + 6]) for i in range(0, len(apache), 6)) + "\n */\n"
    filler = " and then some other words that have nothing to do with it" * 20
    full = {name: licences.TEMPLATES[name][-1] for name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MIT")}
    expected = {0: "Apache-2.0", 1: "GPL-3.0", **dict(enumerate(full, 2))}
    texts = [filler + "\n" + header + filler, filler + ". " + licences.TEMPLATES["GPL-3.0"][0] + filler,
             *(f"{filler}\n{text}\n{filler}" for text in full.values())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = licences.scan_licences(docs).collect()
    assert sorted((r.doc_id, r.licence) for r in got) == sorted(expected.items())
    assert all(r.similarity > 0.95 for r in got)
