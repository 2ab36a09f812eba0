"""The corpus pipeline from a small made-up documents table to training windows."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

VOWELS = "aeiou"


def test_documents_become_windows(spark, tmp_path):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("bdklmnrst") + rng.choice(VOWELS) for _ in range(rng.randint(1, 3)))
    texts = [". ".join(" ".join(word() for _ in range(12)).capitalize() for _ in range(15)) + "." for _ in range(30)]
    secret = "4539578763621486"  # an invented card number
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0], "en", "a", 1), (101, "short", "en", "a", 5), (102, None, None, None, None), (5, texts[1] + " x", "en", "b", 1),
             (103, texts[2][:300] + f" pay {secret} now. " + texts[3][300:], "en", "a", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {101, 102, 100}.isdisjoint(r.doc_id for r in pieces)
    assert len({r.doc_id for r in pieces}) > 15
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    known = {tuple(tokenizer.encode(t, add_special_tokens=False).ids) for _, t, *_ in rows[:30]}
    whole = [tuple(np.frombuffer(bytes(r.ids), "<u4").tolist()) for r in pieces if r.length == r.doc_tokens and r.doc_id < 30 and r.doc_id != 5]
    assert whole and all(ids[:-1] in known and ids[-1] == 2 for ids in whole)
    assert secret not in "".join(tokenizer.decode(np.frombuffer(bytes(r.ids), "<u4").tolist()).replace(" ", "") for r in pieces)
