"""Quality rules against plain counting, and the bit arithmetic of policies."""

from __future__ import annotations

import re

from mailfold.llm import quality

from .corpora import empty_documents, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(inside))


def test_measurements_equal_plain_counts(spark):
    docs = odd_documents(spark, [("one two three four five six seven eight nine " * 3) + "#$ & end", "é" * 5 + "\x0bb\x85c"])
    docs = docs.filter("doc_id is null or doc_id != 18")  # the longest is left out of quadratic counting
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in quality.build_ledger(docs).collect()]
    assert sorted(got, key=str) == sorted([(i, *plain(t)) for i, t in texts], key=str)


def test_base_rules_and_ablations(spark):
    ledger = quality.build_ledger(odd_documents(spark))
    rows = quality.apply_policy(ledger, quality.STRICT).collect()
    for r in rows:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    rule = {r.rule: r for r in quality.ablations(ledger, quality.STRICT).collect()}
    bit = quality.rule_mask(["too_few_words"])
    assert rule["too_few_words"].failed == sum(r.n_words < 20 for r in rows)
    assert rule["too_few_words"].failed_alone == sum(r.failures == bit for r in rows)


def test_filter_keeps_rows_as_they_are(spark):
    docs = odd_documents(spark)
    good = {r.doc_id for r in quality.apply_policy(quality.build_ledger(docs), quality.STRICT).collect() if r.kept}
    out = quality.keep_passing(docs)
    assert out.schema.simpleString() == docs.schema.simpleString()
    assert sorted(map(str, out.collect())) == sorted(str(r) for r in docs.collect() if r.doc_id in good)
    assert quality.keep_passing(empty_documents(spark)).count() == 0
