"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the failures as
one bitmask beside the measurements, so that a policy (a named version of
which rules reject) is a mask: applying another policy, or asking what a
rule rejects on its own, is bit arithmetic over the ledger and never reads the
texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import WORD_BREAKS, map_texts, text_bytes

SYMBOLS = b"#*$%&|<>"
WINDOW = 8  # words of a repeated passage within one text

MEASUREMENTS = ("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
                "n_repeat_words long, n_upper long, n_exclaimed long")

# Rules in the order of their bits.  Each takes a ledger row's measurements.
# Integer arithmetic keeps the verdicts exact.
RULES = {
    "too_few_words": lambda m: m["n_words"] < 20,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "word_length": lambda m: not 2 * m["n_words"] <= m["word_chars"] <= 15 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"] and m["n_words"] > 0,
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "shouting": lambda m: 2 * m["n_upper"] > m["word_chars"] > 0,
    "exclamations": lambda m: 2 * m["n_exclaimed"] > m["n_words"],
}
BASE_RULES = ("too_few_words", "repeated_passages")


@dataclass(frozen=True)
class Policy:
    """A version of the filter: the names of the rules whose failure rejects a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return rule_mask(self.rules)


def rule_mask(rules) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


BASE = Policy("base", BASE_RULES)
STRICT = Policy("strict-1", tuple(RULES))


def measure_text(text: bytes) -> dict[str, int]:
    """Measurements of one whole text; words are runs of bytes other than ASCII white space."""
    words = text.split()
    lines, dup_lines, seen = 0, 0, set()
    for line in text.split(b"\n"):
        if line.strip():
            lines += 1
            dup_lines += line in seen
            seen.add(line)
    letters = text.translate(None, WORD_BREAKS)
    return {
        "n_words": len(words),
        "word_chars": len(letters) - _continuations(letters),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_lines": lines,
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeated_words(words),
        "n_upper": len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        "n_exclaimed": text.count(b"!! ") + text.endswith(b"!!"),
    }


def _continuations(text: bytes) -> int:
    return 0 if text.isascii() else len(text) - len(text.translate(None, bytes(range(0x80, 0xC0))))


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight words that the text holds twice or more, the first included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    joined = b" ".join(words)
    ends, at = [], -1
    for w in words:
        at += len(w) + 1
        ends.append(at)
    starts = [0] + [e + 1 for e in ends[:-1]]
    windows = [joined[a:b] for a, b in zip(starts, ends[WINDOW - 1:])]
    if len(set(windows)) == n:
        return 0
    once, twice = set(), set()
    for w in windows:
        (twice if w in once else once).add(w)
    total, covered = 0, 0
    for i, w in enumerate(windows):
        if w in twice:
            total += i + WINDOW - max(i, covered)
            covered = i + WINDOW
    return total


def failure_bits(measured: dict[str, int]) -> int:
    return sum(1 << i for i, failed in enumerate(RULES.values()) if failed(measured))


def build_ledger(docs: DataFrame) -> DataFrame:
    """One ledger row per document row: doc_id, the measurements and ``failures`` (one bit per rule).

    Reads ``doc_id`` and ``text`` only; other columns are ignored whatever
    their names.  A NULL text counts as empty (it fails ``too_few_words``);
    repeated rows get one ledger row each; an empty table gives an empty
    ledger.
    """
    def measure():
        def one(text: bytes) -> tuple:
            measured = measure_text(text)
            return (*measured.values(), failure_bits(measured))
        return one

    return map_texts(docs, measure, f"{MEASUREMENTS}, failures long")


def apply_policy(ledger: DataFrame, policy: Policy) -> DataFrame:
    """The ledger with ``base_failed`` and the policy's verdict ``kept``."""
    failures = F.col("failures")
    base = failures.bitwiseAND(F.lit(BASE.mask)) != 0
    return (ledger.withColumn("base_failed", base)
            .withColumn("kept", ~base & (failures.bitwiseAND(F.lit(policy.mask)) == 0)))


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only this rule rejects.

    One pass over the ledger's bitmasks: masks are counted first, so the
    result is worked out on at most one row per combination of failures.
    """
    masks = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("mask")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask([r])).cast("long").alias("bit"))
                      for r in policy.rules])
    each = masks.select("mask", "count", F.inline(rules))
    fails = F.col("mask").bitwiseAND(F.col("bit")) != 0
    return (each.groupBy("rule")
            .agg(F.sum(F.when(fails, F.col("count")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("mask") == F.col("bit"), F.col("count")).otherwise(0)).alias("failed_alone")))


def keep_passing(docs: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """The document rows that the policy keeps, with all their columns as they are.

    Rows are judged where they are read: no join, no shuffle.
    """
    mask = policy.mask | BASE.mask
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_bytes().alias("text"))

    def run(stream):
        for batch in stream:
            good = [failure_bits(measure_text(t.as_py())) & mask == 0 for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0)], names=["row"]).filter(pa.array(good, pa.bool_()))

    return marked.mapInArrow(run, marked.select("row").schema).select("row.*")
