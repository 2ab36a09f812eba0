"""Token alignment against tokens compared one by one."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from mailfold.llm import alignment

from .corpora import empty_documents, odd_documents

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
LETTERS = {**{chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}}
LETTERS |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in LETTERS)}


def spans(pieces):
    end, out = 0, []
    for piece in pieces:
        out.append((end, end + len(piece)))
        end += len(piece)
    return out


def brute_force(texts):
    first, second = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    first.encode_special_tokens = True
    docs = []
    for text in texts:
        whole = " " + (text or "")
        a = first.encode(whole, add_special_tokens=False)
        a_pieces = [bytes(LETTERS[c] for c in token) for token in a.tokens]
        b = second.encode(text or "")
        b_pieces = [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i)
                    else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_pieces) != whole.encode() or b"".join(b_pieces) != whole.encode():
            docs.append(([], [], [], [], []))
            continue
        a_spans, b_spans = spans(a_pieces), spans(b_pieces)
        links = [(x, y) for x, (s, e) in zip(a.ids, a_spans) for y, (t, f) in zip(b, b_spans) if s < f and t < e]
        ends = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        groups = ["|".join(",".join(str(i) for i, (_, e) in zip(ids, places) if low < e <= high) for ids, places in ((a.ids, a_spans), (b, b_spans)))
                  for low, high in zip([0, *ends], ends)]
        docs.append((a.ids, b, groups, links, set(links)))
    held = Counter(pair for *_, pairs in docs for pair in pairs)
    highest = Counter()
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    return [(len(a), len(b), len(groups), len(links), sum(held[p] == highest[p[0]] for p in links), sum(held[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for a, b, groups, links, _ in docs]


@pytest.mark.parametrize("block_bytes, runs, together", [(1 << 21, 64, 512), (300, 2, 1)])
def test_figures_equal_brute_force(spark, monkeypatch, block_bytes, runs, together):
    for name, value in (("BLOCK_BYTES", block_bytes), ("RUNS", runs), ("BLOCKS_TOGETHER", together)):
        monkeypatch.setattr(alignment, name, value)
    docs = odd_documents(spark, ["<|endoftext|> it's  12,5\r\n▁x", "Ж中 ​\U0001f600", " two  spaces ", "tab\tand\x00nul", "<s></s><unk><0x41>"])
    docs = docs.filter("text is null or length(text) < 3000").repartition(3)
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    expected = sorted((str(doc), *figures) for (doc, _), figures in zip(rows, brute_force([t for _, t in rows])))
    found = sorted((str(r[0]), *r[1:]) for r in alignment.align_tokens(docs, A, B).collect())
    assert found == expected


def test_fast_encoder_gives_the_files_ids():
    with open(A, "rb") as f:
        side = alignment.Side(("json", f.read()))
    library, rng = Tokenizer.from_file(A), random.Random(5)
    library.encode_special_tokens = True
    for _ in range(3000):
        text = "".join(rng.choice("aeinrst ETA  '\n\t.,-12éüßñou <|>") for _ in range(rng.randint(1, 60)))
        assert side.encode(text) == library.encode(" " + text, add_special_tokens=False).ids


def test_no_documents(spark):
    assert alignment.align_tokens(empty_documents(spark), A, B).count() == 0
