"""Small hand-made documents with odd rows, for comparisons with brute force."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, size long, component_id long"


def invented_text(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 6))) for _ in range(n))


def odd_documents(spark, more=()):
    """Documents with NULLs, empty and very long texts, copies, repeated rows and extra columns
    named like the operators' own."""
    rng = random.Random(7)
    base = [invented_text(rng, n) for n in (40, 60, 90, 25, 300)]
    words = base[1].split(" ")
    texts = [*base, base[0], base[0].upper(), " ".join(words[:-1]), " ".join(words[:30] + ["new"] + words[30:]),
             None, "", " \n\t ", "one", "one two", "One  TWO", "a " * 5000, "line one\nline one\nline two here\n",
             "x" * 30000, invented_text(rng, 9000), "emoji 😀 é b c <|endoftext|> d", *more]
    rows = [(i, t, "en", ("a", "b", None, "ü", "c")[i % 5], None, "r", 5, 9) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, base[2], None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)
