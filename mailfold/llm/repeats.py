"""Removal of passages that repeat an earlier document, byte for byte.

A byte goes if it lies in a string of fifty bytes that also starts in a document
with a smaller id.  Sorting every suffix of a corpus to find such strings
costs many times its size, so only a sample of suffixes is sorted and the rest
is induced from it: each window of fifty bytes is represented by the position
in it whose next 24 bytes hash lowest.  Equal windows choose the same position,
so all repeats meet at their samples.

1. Neighbouring windows with the same sample form a region.  Regions are
   sorted by sample, content and document; one that an earlier document holds
   as a whole is a repeat.
2. Windows are compared one by one only in the first occurrence of regions
   whose sample also occurs in a different region: at the edges of passages.
3. The repeats of each document are joined to its text and cut out.

Each task first settles what its own documents settle, so that a passage that
very many documents share reaches the sort a few times a task, not once a
document.  Runs are sorted on disk by Spark; no step holds more than one
document and one run of regions.
"""

from __future__ import annotations

import hashlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .batches import stored, text_bytes

LENGTH = 50  # bytes of a repeat
GRAM = 24  # bytes that a sample is chosen by
BLOCK = 1 << 21  # windows handled at once
RUN = 1 << 20  # regions or windows that a task compares among its own documents
OPEN, REPEATED, MIXED = 0, 1, 2  # what is known of a region


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 24 bytes from each position."""
    word = data.astype(np.uint64)
    for step in (1, 2, 4):
        word = word[:-step] | word[step:] << np.uint64(8 * step)
    mixed = (word[:-16] * np.uint64(0x9E3779B97F4A7C15)) ^ (word[8:-8] * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed ^= mixed >> np.uint64(29)
    mixed += word[16:] * np.uint64(0x165667B19E3779F9)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _mixed(*parts: np.ndarray) -> np.ndarray:
    out = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        out = (out ^ part) * np.uint64(0x9FB21C651E98DF25)
        out ^= out >> np.uint64(32)
    return out.view(np.int64)


def _blocks(text: bytes):
    """Start, hashes and regions (first window, last window, sample, content) of each block of a text."""
    for at in range(0, len(text) - LENGTH + 1, BLOCK):
        hashes = _gram_hashes(np.frombuffer(text, np.uint8, min(BLOCK + LENGTH - 1, len(text) - at), at))
        least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        reach, inside = 1, LENGTH - GRAM + 1
        while reach < inside:
            step = min(reach, inside - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        least &= np.uint64(0xFFFFFFFF)
        cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
        first, last = np.concatenate([[0], cuts]), np.concatenate([cuts - 1, [len(least) - 1]])
        # Four strings of 24 bytes cover any region, which has 50 to 76.
        content = _mixed(hashes[first], hashes[first + GRAM], hashes[last + LENGTH - 2 * GRAM],
                         hashes[last + LENGTH - GRAM], (last - first).astype(np.uint64))
        yield at, hashes, first, last, hashes[least[first].astype(np.int64)].view(np.int64), content


def _groups(sample: np.ndarray, content: np.ndarray, doc: np.ndarray):
    """For rows in order: whether an earlier document has the same, and the starts of equal rows."""
    new = np.concatenate([[True], (sample[1:] != sample[:-1]) | (content[1:] != content[:-1])])
    starts = np.flatnonzero(new)
    return doc[starts][np.cumsum(new) - 1] < doc, starts


def merged_spans(spans: pa.ListArray) -> tuple[list[int], list[list[int]]]:
    """For lists of (start, stop): how many maximal runs each list covers, and the edges of all runs in turn.

    Spans that touch are one run.
    """
    counts = spans.value_lengths().fill_null(0).to_numpy()
    start, stop = (c.to_numpy(zero_copy_only=False) for c in spans.flatten().flatten())
    row = np.repeat(np.arange(len(counts)), counts)
    start, stop = row << 32 | start, row << 32 | stop  # lists lie behind each other
    order = np.argsort(start)
    start, reach = start[order], np.maximum.accumulate(stop[order])
    new = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]])[:len(start)])
    ends = np.concatenate([new[1:] - 1, [len(start) - 1]])[:len(new)]
    runs = np.bincount(start[new] >> 32, minlength=len(counts))
    return runs.tolist(), np.stack([start[new] & 0xFFFFFFFF, reach[ends] & 0xFFFFFFFF], 1).tolist()


def _settle_regions(doc, sample, content):
    """Rows (doc_id, sample, content, state) of a run of regions, at most two open ones a sample.

    Among three different regions with one sample, the middle one is known to
    be mixed; the outer two go on, to tell other tasks of each other.
    """
    if (doc[1:] < doc[:-1]).any():
        order = np.argsort(doc, kind="stable")
        doc, sample, content = doc[order], sample[order], content[order]
    order = np.lexsort((content, sample))  # equal regions stay in the order of documents
    doc, sample, content = doc[order], sample[order], content[order]
    again, starts = _groups(sample, content, doc)
    same = np.concatenate([[False], sample[starts[1:]] == sample[starts[:-1]], [False]])
    state = np.where(again, REPEATED, OPEN)
    state[starts[same[1:] & same[:-1]]] = MIXED
    wanted = again.copy()
    wanted[starts] = True
    # Settled rows need not meet any other and are spread evenly.
    sample = np.where(state == OPEN, sample, content ^ doc * 0x9E3779B97F4A7)
    return [pa.array(c[wanted]) for c in (doc, sample, content, state.astype(np.int8))]


def _region_rows(docs: DataFrame) -> DataFrame:
    def run(stream):
        held, size = [], 0

        def settled():
            return pa.RecordBatch.from_arrays(_settle_regions(*(np.concatenate(c) for c in zip(*held))),
                                              names=["doc_id", "sample", "content", "state"])

        for batch in stream:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for *_, sample, content in _blocks(text.as_py()):
                    held.append((np.full(len(sample), doc_id, np.int64), sample, content))
                    size += len(sample)
                if size >= RUN:
                    yield settled()
                    held, size = [], 0
        if held:
            yield settled()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, sample long, content long, state byte")


def _settle_sorted(regions: DataFrame) -> DataFrame:
    """doc_id, content and state of repeated and mixed regions, from partitions sorted by sample, content and document."""
    def run(stream):
        held = np.zeros((3, 0), np.int64)  # the first row of the last region seen
        for batch in stream:
            rows, state = np.stack([c.to_numpy() for c in batch.columns[:3]]), batch.column(3).to_numpy()
            known, rows = rows[:, state != OPEN], np.concatenate([held, rows[:, state == OPEN]], axis=1)
            doc, sample, content = rows
            again, mixed = np.zeros(0, bool), np.zeros(0, np.int64)
            if len(doc):
                again, starts = _groups(sample, content, doc)
                same = np.concatenate([[False], sample[starts[1:]] == sample[starts[:-1]], [False]])
                mixed, held = starts[same[1:] | same[:-1]], rows[:, starts[-1:]]
            states = [state[state != OPEN], np.full(again.sum(), REPEATED, np.int8), np.full(len(mixed), MIXED, np.int8)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([known[k], rows[k][again], rows[k][mixed]])) for k in (0, 2)]
                + [pa.array(np.concatenate(states))], names=["doc_id", "content", "state"])

    return regions.mapInArrow(run, "doc_id long, content long, state byte")


def _joined(row, start, stop):
    """Places where runs of spans begin and end, for spans in order of row and start."""
    cut = np.flatnonzero((row[1:] != row[:-1]) | (start[1:] > stop[:-1])) + 1
    return (np.concatenate([[0], cut]), np.concatenate([cut - 1, [len(row) - 1]])) if len(row) else (cut, cut)


def _edge_windows(marked: DataFrame) -> DataFrame:
    """Spans known as repeats (no window), and the windows still to be compared.

    Most of the job's disk goes to these rows, so they are kept short: ``place`` holds
    version and start, and of the sample 24 bits, which with the window's own 64 tell windows apart.
    """
    schema = "size long, sample long, window long, place long, doc_id long"
    names = [c.split()[0] for c in schema.split(", ")]

    def table(doc, version, start, stop, sample=None, window=None):
        if window is None:  # nothing to meet: spread evenly
            sample, window = version + start * 0x9E3779B97F4A7, pa.nulls(len(doc), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(stop - start), pa.array(sample), pa.array(window), pa.array(version << 32 | start), pa.array(doc)], names=names)

    def settled(held, spans):
        yield table(*(np.concatenate(c) for c in zip(*spans)))
        doc, version, start, sample, window = (np.concatenate(c) for c in zip(*held))
        row = np.repeat(np.arange(len(held)), [len(h[0]) for h in held])
        again = np.zeros(len(doc), bool)
        if len(doc):
            order = np.argsort(window ^ sample * 0x9E3779B97F4A7)
            s, w, d = sample[order], window[order], doc[order]
            new = np.concatenate([[True], (s[1:] != s[:-1]) | (w[1:] != w[:-1])])
            again[order] = np.minimum.reduceat(d, np.flatnonzero(new))[np.cumsum(new) - 1] < d
        yield table(*(c[~again] for c in (doc, version, start, start + LENGTH, sample & 0xFFFFFF, window)))
        doc, version, start, row = (c[again] for c in (doc, version, start, row))
        a, b = _joined(row, start, start + LENGTH)
        yield table(doc[a], version[a], start[a], start[b] + LENGTH)

    def run(stream):
        held, spans, size = [], [], 0
        for batch in stream:
            for doc_id, version, text, repeated, mixed in zip(*(batch.column(k) for k in range(5))):
                doc_id, version = doc_id.as_py(), version.as_py()
                repeated, mixed = (np.array(c.values, np.int64) for c in (repeated, mixed))
                for at, hashes, first, last, sample, content in _blocks(text.as_py()):
                    whole = np.isin(content, repeated)
                    part = np.isin(content, mixed) & ~whole
                    start, stop = first[whole] + at, last[whole] + at + LENGTH
                    a, b = _joined(np.zeros(len(start)), start, stop)
                    spans.append((np.full(len(a), doc_id), np.full(len(a), version), start[a], stop[b]))
                    sizes = (last - first + 1)[part]
                    i = np.arange(sizes.sum()) + np.repeat(first[part] - np.cumsum(sizes) + sizes, sizes)
                    window = _mixed(hashes[i], hashes[i + GRAM], hashes[i + LENGTH - GRAM])
                    held.append((np.full(len(i), doc_id), np.full(len(i), version), i + at, np.repeat(sample[part], sizes), window))
                    size += len(i) + len(a)
                if size >= RUN:
                    yield from settled(held, spans)
                    held, spans, size = [], [], 0
        if held:
            yield from settled(held, spans)

    return marked.select("doc_id", "version", "text", "repeated", "mixed").mapInArrow(run, schema)


def _version():
    """Tells different texts of one doc_id apart."""
    return F.shiftrightunsigned(F.xxhash64("text"), 32)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, version (of the text) and the spans (start, stop) to remove, for documents that have any."""
    texts = docs.filter("doc_id is not null").select("doc_id", text_bytes().alias("text"))
    texts = texts.withColumn("version", _version()).filter(F.length("text") >= LENGTH)
    regions = _region_rows(texts).repartition("sample").sortWithinPartitions("sample", "content", "doc_id")
    flags = (_settle_sorted(regions).groupBy("doc_id")
             .agg(*(F.collect_list(F.when(F.col("state") == state, F.col("content"))).alias(name)
                    for state, name in ((REPEATED, "repeated"), (MIXED, "mixed")))))
    first = F.first("doc_id").over(Window.partitionBy("window", "sample").orderBy("doc_id"))
    spans = (_edge_windows(texts.join(stored(flags, "repeated-regions"), "doc_id")).withColumn("_first", first)
             .filter("window is null or _first < doc_id")
             .select("doc_id", F.shiftrightunsigned("place", 32).alias("version"), F.col("place").bitwiseAND(0xFFFFFFFF).alias("start"), "size")
             .withColumn("stop", F.col("start") + F.col("size")))
    return stored(spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "repeats")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, kept (the remaining bytes), n_bytes, n_removed, n_spans and kept_sha256 of every document row.

    Strings are judged on the texts as given, not on what is left of them, and
    never reach across documents.  NULL texts count as empty.  Repeated rows
    share their doc_id, so they don't remove each other; rows without a doc_id
    have no place in the order and stay whole.  Only ``doc_id`` and ``text``
    are read.
    """
    spans = repeated_spans(docs)
    texts = docs.select("doc_id", text_bytes().alias("text")).withColumn("version", _version())
    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string"

    def run(stream):
        for batch in stream:
            rows, at = [], 0
            runs, cuts = merged_spans(batch.column(2))
            for doc_id, text, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), runs):
                edges = [0, *chain.from_iterable(cuts[at:at + n]), len(text)]
                at += n
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc_id, kept, len(text), len(text) - len(kept), n, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, types)], names=[c.split()[0] for c in schema.split(", ")])

    types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return texts.join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans").mapInArrow(run, schema)
