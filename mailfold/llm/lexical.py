"""Ranked word search over a corpus, for many queries at once.

Documents are indexed in shards.  A shard holds, for every word that a query
asks for, its documents in order of the word's impact on their score.  Queries
read all their lists from the top.  A document that turns up in one list is
looked up in the others at once, and its places there count as seen; the
best position of a list is the end of its seen beginning.  No unseen document can
score more than the impacts behind the best positions together, so a query stops
once this bound lies strictly below its k-th score.  A task carries the k best
documents of each query from shard to shard, and Spark merges the tasks'.

Queries are taken in blocks of bounded size, each against all documents.

Odd input: NULL texts have no words; queries without words, or that match
nothing, have no result.  Rows of ``queries`` with the same id are one query.
Repeated documents are ranked one by one, and a document without an id comes
after all others of its score.  Only the id and text columns are read.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .batches import stored, text_bytes

K = 10
SHARD_DOCS, SHARD_ENTRIES = 1 << 14, 1 << 22  # a shard is closed at either
BLOCK_QUERIES, BLOCK_BYTES = 5_000, 1 << 22  # queries ranked together, and their text
FIRST_READ = 8  # entries of each list in a query's first step
NO_ID = (1 << 63) - 1
# Words are runs of ASCII letters, digits and everything beyond ASCII; A-Z become small.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

SHARD = "ids binary, lengths binary, words binary, places binary, times binary, n_docs long, n_words long"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def query_blocks(queries: DataFrame, id_column: str):
    """Lists of (id, distinct words), together no longer than a block may be."""
    block, size = [], 0
    rows = queries.select(F.col(id_column).cast("long").alias("id"), text_bytes().alias("text")).orderBy("id")
    for row in rows.toLocalIterator():
        words = set(words_of(bytes(row.text)))
        if block and block[-1][0] == row.id:
            block[-1][1].update(words)
            continue
        if len(block) >= BLOCK_QUERIES or size > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row.id, words))
        size += len(row.text)
    if block:
        yield block


def build_shards(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Documents in shards: ids, lengths, and where the known words occur how often."""
    def run(stream):
        ids, lengths, found, entries = [], [], [], 0

        def shard():
            words = np.concatenate([np.array(f, np.int64) for f in found]) if found else np.zeros(0, np.int64)
            places = np.repeat(np.arange(len(ids)), [len(f) for f in found])
            keys, times = np.unique(words * len(ids) + places, return_counts=True)
            sizes = np.array(lengths, np.int64)
            columns = [np.array([NO_ID if i is None else i for i in ids], np.int64), sizes, (keys // len(ids)).astype(np.int32),
                       (keys % len(ids)).astype(np.int32), times.astype(np.int32)]
            return pa.RecordBatch.from_arrays(
                [pa.array([c.tobytes()], pa.binary()) for c in columns]
                + [pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())])],
                names=[c.split()[0] for c in SHARD.split(", ")])

        for batch in stream:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                ids.append(doc)
                lengths.append(len(words))
                found.append([w for w in map(known.get, words) if w is not None])
                entries += len(found[-1])
                if len(ids) == SHARD_DOCS or entries >= SHARD_ENTRIES:
                    yield shard()
                    ids, lengths, found, entries = [], [], [], 0
        if ids:
            yield shard()

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(run, SHARD)


def document_frequencies(shards: DataFrame, n_words: int) -> np.ndarray:
    """Documents that hold each of the known words."""
    def run(stream):
        total = np.zeros(n_words, np.int64)
        for batch in stream:
            for words in batch.column(0):
                total += np.bincount(np.frombuffer(words.as_py(), np.int32), minlength=n_words)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["word", "n"])

    out = np.zeros(n_words, np.int64)
    for row in shards.select("words").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        out[row.word] = row.n
    return out


class Shard:
    """The impact lists of one shard."""

    def __init__(self, row: dict, weights: np.ndarray, n_docs: int, n_words: int):
        ids, lengths = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["lengths"], np.int64)
        words, self.places, times = (np.frombuffer(row[c], np.int32) for c in ("words", "places", "times"))
        damping = np.array([10 + 90 * n * n_docs // n_words for n in lengths.tolist()], np.int64)
        times = times.astype(np.int64)
        self.ids = ids
        self.impacts = weights[words] * (1_000_000_000 * times // (1000 * times + 8 * damping[self.places]))
        self.order = np.lexsort((self.places, -self.impacts, words))  # list after list, from the top
        self.position = np.empty(len(words), np.int64)
        self.position[self.order] = np.arange(len(words))
        self.starts = np.searchsorted(words, np.arange(len(weights) + 1))

    def search(self, words: list[int], best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best (scores, ids) of this shard's documents and those in ``best``."""
        lists = [(self.starts[w], self.starts[w + 1]) for w in words if self.starts[w] < self.starts[w + 1]]
        seen_places = [np.zeros(end - start + 1, bool) for start, end in lists]
        bests, seen, depth, step = [0] * len(lists), np.zeros(len(self.ids), bool), 0, FIRST_READ
        while lists:
            read = np.concatenate([self.places[self.order[start + depth:min(start + depth + step, end)]] for start, end in lists])
            new = np.unique(read)
            new = new[~seen[new]]
            seen[new] = True
            depth, step = depth + step, step * 2
            scores, bound = np.zeros(len(new), np.int64), 0
            for i, (start, end) in enumerate(lists):
                if len(new):  # direct access: this list's entries of the new documents
                    at = start + np.searchsorted(self.places[start:end], new)
                    hit = np.flatnonzero(self.places[np.minimum(at, end - 1)] == new)
                    hit = hit[at[hit] < end]
                    scores[hit] += self.impacts[at[hit]]
                    seen_places[i][self.position[at[hit]] - start] = True
                bests[i] += int(np.argmin(seen_places[i][bests[i]:]))  # the last place is never seen
                if start + bests[i] < end:
                    bound += int(self.impacts[self.order[start + bests[i]]])
            some = scores > 0
            best = top(np.concatenate([best[0], scores[some]]), np.concatenate([best[1], self.ids[new[some]]]), k)
            if bound == 0 or (len(best[0]) == k and bound < best[0][-1]):
                break
        return best


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > 4 * k:
        some = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[some], ids[some]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search(docs: DataFrame, queries: DataFrame, id_column: str = "item_id", k: int = K) -> DataFrame:
    """The k documents that match each query best: the id column, rank (from 1), doc_id and score.

    A word's weight falls with the share of documents that hold it, and its
    impact grows with its occurrences, less so in long documents.  Scores are
    whole numbers; equal ones are ranked by ``doc_id``.
    """
    spark, found = docs.sparkSession, None
    for block in query_blocks(queries, id_column):
        known = {w: i for i, w in enumerate(sorted(set().union(*(words for _, words in block))))}
        shards = stored(build_shards(docs, known), "word-shards")
        totals = shards.agg(F.sum("n_docs"), F.sum("n_words")).first()
        n_docs, n_words = totals[0] or 0, totals[1] or 0
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
                            for n in document_frequencies(shards, len(known)).tolist()], np.int64)
        asked = [(name, sorted(known[w] for w in words if weights[known[w]] > 0)) for name, words in block]

        def run(stream, asked=asked, weights=weights, n_docs=n_docs, n_words=n_words):
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
            for batch in stream:
                for row in batch.to_pylist():
                    if row["n_words"]:
                        shard = Shard(row, weights, n_docs, n_words)
                        best = [shard.search(words, b, k) for (_, words), b in zip(asked, best)]
            names = [name for (name, _), b in zip(asked, best) for _ in b[0]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.array(np.concatenate([b[1] for b in best])),
                 pa.array(np.concatenate([b[0] for b in best]))], names=["query", "doc_id", "score"])

        rows = shards.mapInArrow(run, "query long, doc_id long, score long")
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        found = spark.createDataFrame([], "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select(F.col("query").alias(id_column), "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
