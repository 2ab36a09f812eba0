"""Token counts and packed windows against the tokenizer library's own output."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from mailfold.llm import packing, token_counts
from mailfold.llm.batches import text_bytes

from .corpora import empty_documents, odd_documents

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")


def library_ids(name, text):
    path = os.path.join(FOLDER, name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode(text)
    return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, tmp_path, name):
    docs = odd_documents(spark, ["a\r\n\r\nb  it's 12,5 <|startoftext|>X<|endoftext|>", "é ́x Å z"])
    cache, path = str(tmp_path / "counts"), os.path.join(FOLDER, name)
    expected = sorted((str(r.doc_id), len((r.text or "").encode()), len(library_ids(name, r.text or ""))) for r in docs.collect())
    first = sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path, cache).collect())
    assert first == expected
    stored = spark.read.parquet(cache).count()
    again = sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path, cache).collect())
    assert again == expected and spark.read.parquet(cache).count() == stored
    assert token_counts.count_tokens(empty_documents(spark), path, cache).count() == 0


def test_pieces_hold_every_id_once_and_fill_their_windows(spark):
    docs = odd_documents(spark).filter("doc_id is not null").dropDuplicates(["doc_id"])
    rows = packing.pack_documents(docs, WORDS).collect()
    texts = {r.doc_id: bytes(r.t).decode() for r in docs.select("doc_id", text_bytes().alias("t")).collect()}
    documents, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    assert set(documents) == set(texts)
    for doc, pieces in documents.items():
        pieces.sort(key=lambda r: r.start)
        ids = [i for r in pieces for i in np.frombuffer(bytes(r.ids), "<u4").tolist()]
        assert ids == library_ids("word_bpe_49k.json", texts[doc]) + [2]
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for pieces in windows.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert sum(r.length for r in pieces) == pieces[0].window <= 4096
    assert packing.pack_documents(empty_documents(spark), WORDS).count() == 0


def test_step_groups_hold_equal_tokens(spark):
    docs = odd_documents(spark).coalesce(1)
    groups = defaultdict(int)
    for r in packing.pack_documents(docs, WORDS).collect():
        groups[r.window, r.step_group] += r.length
    for size in {w for w, _ in groups}:
        tokens = [groups[w, g] for w, g in sorted(groups) if w == size]
        assert all(t == packing.STEP_TOKENS for t in tokens[:-1]) and tokens[-1] <= packing.STEP_TOKENS
