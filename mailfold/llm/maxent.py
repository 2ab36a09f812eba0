"""A hashed maximum-entropy language model.

The probability of a word is that of its class given the words before it,
times that of the word in its class.  The first factor is a softmax over few
classes with hashed features: the previous word, the word before it (a
skip), and the pair of the classes one and three words back.  It is trained by
gradient steps inside the tasks, whose weights are averaged between rounds, each
feature's by how often a task met it; each round takes another part of the training
documents.  The more distinct words a corpus has, the more contexts are told
apart.  The second factor has the word's own weight only, so that its best fit is
known from counts.

Classes are the most frequent words, one each, and groups of word endings.
Words are told apart by 56-bit hashes; the low byte of a word's code holds
its ending group.  Texts are turned into codes once, and every pass after that
reads the codes.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .batches import stored, text_bytes, worker_state

ENDINGS = 16  # groups of words by their last letters, apart for words that close a sentence
TOP = 15  # most frequent words with a class of their own
CLASSES = ENDINGS + TOP + 1  # and the end of the text
END = (zlib.crc32(b"end of text") << 8) | 255
BITS = 12  # the fewest hashed features of each kind: 4096
BLOCK = 1024  # features whose weights are summed in one row
KINDS = 3
FREQUENT = 100_000  # words whose counts all tasks hold; the counts of rarer words are joined
REMEMBERED = 150_000  # words whose codes a Python worker keeps: the first ones, most of them frequent
ROUNDS = 2
LEARNERS = 4  # training tasks for each core
STEP = 1024  # tokens of a gradient step
RATE = 1.0
ONES = np.ones(CLASSES, np.float32)  # sums over classes, as a product


def word_code(word: bytes) -> int:
    stem = word.rstrip(b".,;:!?\"'")
    group = zlib.crc32(stem[-2:]) % (ENDINGS // 2) + ENDINGS // 2 * word.endswith(b".")
    return (xxhash.xxh64_intdigest(word) >> 9 << 8) | group


class Coder:
    """Codes of a text's words, small letters in ASCII only, closed by the end of the text."""

    def __init__(self):
        self.known: dict[bytes, int] = {}

    def __call__(self, text: bytes) -> list[int]:
        words = text.lower().split()
        codes = list(map(self.known.get, words))
        if None in codes:
            codes = [word_code(w) if c is None else c for w, c in zip(words, codes)]
            if len(self.known) < REMEMBERED:
                self.known.update(zip(words, codes))
        codes.append(END)
        return codes


def context_bits(distinct: int) -> int:
    """Features of each kind, as a power of two: they grow with the root of the number of distinct words.

    A million words get 16,384 features, a billion 524,288 (200 MB of weights in all).
    """
    return max(BITS, math.ceil(math.log2(distinct + 1) / 2) + 4)


class Model:
    """Class weights, and the codes of the words with a class of their own (in order)."""

    def __init__(self, top: np.ndarray, weights: np.ndarray | None = None, bits: int = BITS):
        self.top, self.bits = np.sort(top), bits
        self.weights = np.zeros((KINDS << bits, CLASSES), np.float32) if weights is None else weights
        self.energy = np.full(len(self.weights), 1.0, np.float32)
        self.met = np.zeros(len(self.weights), np.float32)

    def classes(self, codes: np.ndarray) -> np.ndarray:
        out = codes & 255
        if len(self.top):
            at = np.minimum(np.searchsorted(self.top, codes), len(self.top) - 1)
            out = np.where(self.top[at] == codes, ENDINGS + at, out)
        return np.where(codes == END, CLASSES - 1, out)

    def features(self, codes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Rows of the weights for every token; what lies before a text counts as its end."""
        def back(values, by, first):
            ends = np.flatnonzero(codes == END)
            out = np.concatenate([np.full(by, first), values[:-by]])[:len(values)]
            for k in range(1, by + 1):
                after = ends + k
                out[after[after < len(out)]] = first
            return out
        one, two = (back(codes, k, END) for k in (1, 2))
        near, wide = (back(classes, k, CLASSES - 1) for k in (1, 3))
        mask = (1 << self.bits) - 1
        hashed = [(one * 0x9E3779B1 >> 20) & mask, (two * 0x85EBCA77 >> 20) & mask, near * CLASSES + wide]
        return np.stack([(h & mask) + (k << self.bits) for k, h in enumerate(hashed)], 1).astype(np.uint16 if self.bits < 15 else np.uint32)

    def _scores(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights[features[:, 0]]
        for k in range(1, KINDS):
            scores = scores + self.weights[features[:, k]]
        top = scores.max() if scores.size else 0
        if top - scores.min(initial=0) > 60:  # too far apart for one common shift
            top = scores.max(1, keepdims=True)
        return scores - top

    def log_shares(self, features: np.ndarray) -> np.ndarray:
        scores = self._scores(features)
        return scores - np.log(np.exp(scores) @ ONES)[:, None]

    def learn(self, codes: np.ndarray) -> None:
        """Gradient steps over a run of texts, scaled down for features that moved before."""
        classes = self.classes(codes)
        features = self.features(codes, classes)
        for at in range(0, len(codes), STEP):
            rows, wanted = features[at:at + STEP], classes[at:at + STEP]
            gradient = np.exp(self._scores(rows))
            gradient *= (-1 / (gradient @ ONES))[:, None]
            gradient[np.arange(len(rows)), wanted] += 1
            for k in range(KINDS):
                order = np.argsort(rows[:, k], kind="stable")
                names = rows[order, k]
                starts = np.concatenate([[0], np.flatnonzero(names[1:] != names[:-1]) + 1])
                names, times = names[starts], np.diff(starts, append=len(names)).astype(np.float32)
                total = np.add.reduceat(gradient[order], starts)
                self.met[names] += times
                self.energy[names] += (total * total) @ ONES / times
                self.weights[names] += (RATE / np.sqrt(self.energy[names] * times))[:, None] * total

    def score(self, codes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Log10 probability of each token's class."""
        features, out = self.features(codes, classes), np.empty(len(codes))
        for at in range(0, len(codes), STEP):
            part = slice(at, at + STEP)
            out[part] = self.log_shares(features[part])[np.arange(len(out[part])), classes[part]]
        return out / np.log(10)


def encode(texts: DataFrame) -> DataFrame:
    """doc_id, held_out and the codes of each text's words, as bytes."""
    def run(stream):
        coder = worker_state("word codes", Coder)
        for batch in stream:
            codes = [np.array(coder(text.as_py()), np.int64).tobytes() for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes, pa.binary())],
                                             names=["doc_id", "held_out", "codes"])

    return texts.select("doc_id", "held_out", "text").mapInArrow(run, "doc_id long, held_out boolean, codes binary")


def _runs(stream, column: int, tokens: int = 1 << 18):
    """Codes of many texts at a time."""
    held, size = [], 0
    for batch in stream:
        for codes in batch.column(column):
            held.append(np.frombuffer(codes.as_buffer(), np.int64))
            size += len(held[-1])
            if size >= tokens:
                yield held
                held, size = [], 0
    if held:
        yield held


def count_words(coded: DataFrame) -> DataFrame:
    """code and count of every distinct word, the end of the text included."""
    def run(stream):
        for codes in _runs(stream, 0, 1 << 22):
            names, times = np.unique(np.concatenate(codes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(times)], names=["code", "n"])

    return coded.select("codes").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("count"))


def frequent_words(words: DataFrame, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the most frequent words, in order, no more than ``most``.

    Counts fall into a few hundred steps; only the words of the highest steps
    that fit leave the executors.
    """
    step, room, least = F.floor(F.log2("count") * 8), most, None
    for row in words.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("step")).collect():
        room -= row.n
        if room < 0:
            break
        least = row.step
    if least is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = words.filter(step >= least).toPandas().sort_values(["count", "code"], ascending=[False, True])
    return found["code"].to_numpy(np.int64), found["count"].to_numpy(np.int64)


def train(coded: DataFrame, top: np.ndarray, bits: int = BITS, rounds: int = ROUNDS) -> Model:
    """The class model; the weights of all tasks are averaged on the executors, by how often each met a feature.

    Every task sends its weights once a round, so there are a few tasks for each
    core, however large the corpus is.
    """
    weights, tasks = None, LEARNERS * coded.sparkSession.sparkContext.defaultParallelism
    for number in range(rounds):
        part = coded.filter(F.pmod(F.xxhash64("doc_id", F.length("codes")), F.lit(rounds)) == number).select("codes").coalesce(tasks)

        def learn(stream, start=weights):
            model = Model(top, None if start is None else start.copy(), bits)
            for codes in _runs(stream, 0):
                model.learn(np.concatenate(codes))
            for block in np.flatnonzero(model.met.reshape(-1, BLOCK).any(1)).tolist():
                rows = slice(block * BLOCK, (block + 1) * BLOCK)
                met = model.met[rows, None]
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([np.hstack([model.weights[rows] * met, met]).tobytes()])],
                                                 names=["block", "sums"])

        def total(stream):
            sums = {}
            for batch in stream:
                for block, values in zip(*(c.to_pylist() for c in batch.columns)):
                    sums[block] = sums.get(block, 0) + np.frombuffer(values, np.float32).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()),
                                              pa.array([v.astype(np.float32).tobytes() for v in sums.values()], pa.binary())],
                                             names=["block", "sums"])

        schema = "block long, sums binary"
        learned = Model(top, weights, bits).weights
        for row in part.mapInArrow(learn, schema).repartition("block").mapInArrow(total, schema).collect():
            sums = np.frombuffer(row.sums, np.float32).reshape(BLOCK, CLASSES + 1)
            met = sums[:, -1] > 0  # what no task met keeps its weights
            learned[row.block * BLOCK:][:BLOCK][met] = sums[met, :-1] / sums[met, -1:]
        weights = learned
    return Model(top, weights, bits)


def score_documents(docs: DataFrame, folds: int = 7, held_out_fold: int = 2) -> DataFrame:
    """Log10 probabilities of all whole texts under the model and under plain word frequencies.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score.  Documents whose crc32 of the id falls in the held-out fold are not
    learned from.  A text's end counts as a token.  NULL texts count as empty,
    repeated rows each count and get a row, and a NULL doc_id is never held
    out.  Only ``doc_id`` and ``text`` are read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))
    texts = docs.select("doc_id", F.coalesce(fold == held_out_fold, F.lit(False)).alias("held_out"), text_bytes().alias("text"))
    coded = stored(encode(texts), "word-codes")
    learned = coded.filter(~F.col("held_out"))
    words = count_words(learned).checkpoint()
    codes, counts = frequent_words(words)
    top = codes[codes != END][:TOP]

    # Tokens and distinct words of every class, for the second factor and for the plain frequencies.
    group = F.when(F.col("code").isin(*map(int, top), END), F.col("code")).otherwise(F.col("code").bitwiseAND(F.lit(255)))
    sums = words.groupBy(group.alias("group")).agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("v")).collect()
    total, distinct = sum(r.n for r in sums), sum(r.v for r in sums)
    model = train(learned, top, context_bits(distinct))
    inside = np.zeros(CLASSES)
    for r in sums:
        inside[r.group if r.group < ENDINGS else model.classes(np.array([r.group]))[0]] = r.n + r.v
    inside_log, order = np.log10(inside + 1), np.argsort(codes)
    codes, logs = codes[order], np.log10(counts[order] + 1.0)
    schema = ("row long, doc_id long, held_out boolean, n_tokens long, n_frequent long, counts_log double, "
              "classes_log double, rare array<long>")
    names = [c.strip().split()[0] for c in schema.split(",")]

    def run(stream):
        number = TaskContext.get().partitionId() << 33
        for batch in stream:
            ids, held = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows, at = [], 0
            for texts in _runs([batch], 2):
                run, ends = np.concatenate(texts), np.cumsum([len(t) for t in texts])
                spot = np.minimum(np.searchsorted(codes, run), max(len(codes) - 1, 0))
                found = codes[spot] == run if len(codes) else np.zeros(len(run), bool)
                known = np.where(found, logs[spot], 0.0) if len(codes) else np.zeros(len(run))
                classes = model.classes(run)
                shares = model.score(run, classes) - inside_log[classes]
                starts = ends - [len(t) for t in texts]
                for a, b, x, y, z in zip(starts, ends, np.add.reduceat(found, starts, dtype=np.int64),
                                         np.add.reduceat(known, starts), np.add.reduceat(shares, starts)):
                    rows.append((number, ids[at], held[at], int(b - a), int(x), float(y), float(z), run[a:b][~found[a:b]]))
                    number, at = number + 1, at + 1
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
    scored = coded.mapInArrow(run, schema).checkpoint()
    rare = (scored.select("row", F.explode("rare").alias("code")).groupBy("row", "code").agg(F.count(F.lit(1)).alias("times"))
            .join(words, "code").groupBy("row")
            .agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("rare_log")))
    counts_log = F.col("counts_log") + F.coalesce("rare_log", F.lit(0.0))
    return (scored.drop("rare").join(rare, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
                    F.lit(int(total)).cast("long").alias("train_tokens"),
                    (counts_log - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"),
                    (counts_log + F.col("classes_log")).alias("score")))
