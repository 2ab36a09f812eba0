"""Training windows of conversations: exact round trips, budgets and the loss mask."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from mailfold.llm import chats

SCHEMA = "conv_id long, turn long, role string, text string, section int, tokens string"
# Invented turns with markers and half-escaped markers inside.
NASTY = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<\\\\|", "<", "|", "a<", "", None, "<<||>>\n<|im_end|>\n", "é 😀 \\"]


def invented_turns():
    rng, rows = random.Random(3), []
    for conv in range(12):
        roles = ["system"] * (conv % 3 == 0) + ["user", "assistant"] * rng.randint(1, 8)
        rows += [(conv, t, role, rng.choice(NASTY) if rng.random() < 0.5 else "word " * rng.randint(1, 60))
                 for t, role in enumerate(roles)]
    rows += [(50, t, "system" if t == 3 else ("user", "assistant")[t % 2], f"turn {t} " * 9) for t in range(3, 700)]
    rows += [(51, None, None, "x"), (51, 1, "a role\nof two lines<|", "y"), (None, 1, "assistant", "z"), (52, 0, "system", "alone")]
    rows += [rows[1], rows[1], (53, 0, "user", "long " * 3000), (53, 1, "assistant", "ok")]
    return [(*row, 7, "extra") for row in rows]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_windows_give_every_turn_back_once(spark):
    rows = invented_turns()
    windows = chats.format_chats(spark.createDataFrame(rows, SCHEMA), budget=400, history=100).cache()
    by_conv = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        by_conv[conv].append((turn is None, turn or 0, role or "", text or ""))
    found = {r.conv_id: r for r in chats.read_back(windows).collect()}
    assert set(found) == set(by_conv)
    for conv, turns in by_conv.items():
        turns.sort()
        learned = "".join(text for *_, role, text in turns if role == "assistant")
        row = found[conv]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for *_, role, text in turns)), conv
        assert (row.loss_chars, row.loss_sha256) == (len(learned), digest(learned))


def test_windows_keep_to_the_budget_and_repeat_the_system_turn(spark):
    turns = spark.createDataFrame(invented_turns(), SCHEMA)
    windows = chats.format_chats(turns, budget=400, history=100).collect()
    for w in windows:
        parts = w.text.split(chats.START)[1:]
        assert w.tokens <= 400 or len(parts) - w.repeated == 1
        assert all(w.text[s.start:s.start + s.length + len(chats.END)].endswith(chats.END) for s in w.loss)
    long = sorted((w for w in windows if w.conv_id == 50), key=lambda w: (w.section, w.start))
    assert len(long) > 30
    for before, w in zip(long, long[1:]):
        parts, earlier = w.text.split(chats.START)[1:], before.text.split(chats.START)[1:]
        assert parts[0].startswith("system\nturn 3 ") and w.repeated > 1
        assert parts[w.repeated - 1] == earlier[-1]
    assert [w.repeated for w in windows if w.conv_id == 0][:1] == [0]


def test_no_conversations(spark):
    empty = chats.format_chats(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and chats.read_back(empty).count() == 0


def test_escaped_texts_hold_no_marker(spark):
    texts = [t for t in NASTY if t] + ["<" + "\\" * n + "|" for n in range(5)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chats.escape(F.col("t")).alias("e"),
                                                                        chats.unescape(chats.escape(F.col("t"))).alias("u"))
    assert all("<|" not in r.e and r.u == r.t for r in rows.collect())
