"""How two tokenizers cut the same texts, with corpus-wide counts of token pairs.

Tokens of both sides are laid over the bytes of a text.  Where tokens of both
end together, a group ends; tokens that overlap are linked.  For every pair of
linked ids the corpus says in how many documents it occurs, and every document
learns how common its own links are.

1. Tasks encode documents in blocks and write, for each block, the sorted
   records (pair, document, times) of its links as compressed runs, one for each
   part of the first tokenizer's ids.
2. A heap merges the runs that a task reads and counts the documents of each
   pair; Spark adds up the counts of all tasks.
3. Runs and counts of a part meet in order of the first side's ids, so that the
   highest count of an id is known from its neighbours.  Each run then gives its
   documents their sums.  Many runs of one part are split over several tasks,
   which all get the part's counts.

The number of distinct pairs is bounded by the vocabularies; everything else is
streamed or spread by document.

Odd input: texts that are NULL, empty, or that a tokenizer doesn't give back
byte by byte have no tokens.  Repeated rows count as documents of their own.
Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from heapq import merge
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import stored, text_bytes, worker_state
from .tokens import BYTE_LETTERS, read_tokenizer, version_digest

BLOCK_BYTES = 1 << 21  # text of the documents that are aligned together
PARTS = 16  # parts of the first side's ids
RUNS = 64  # runs of a part that a task merges at a time
BLOCKS_TOGETHER = 512  # blocks whose runs of one part one task reads
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
OTHER_SCRIPTS = re.compile("[^\0-ɏ]")
PAIR = 32  # bits of the second side's id in a pair

DOCUMENT = pa.struct([("place", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                      ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())])
RUN = pa.struct([("part", pa.int64()), ("pairs", pa.binary()), ("spread", pa.binary()), ("places", pa.binary()),
                 ("times", pa.binary())])
BLOCK_SCHEMA = ("block long, documents array<struct<place: long, doc_id: long, n_a: long, n_b: long, n_groups: long, "
                "n_links: long, groups_sha256: string>>, "
                "runs array<struct<part: long, pairs: binary, spread: binary, places: binary, times: binary>>")


class Side:
    """One tokenizer: ids of " " + text, and the bytes of every id."""

    def __init__(self, spec: tuple[str, bytes]):
        kind, content = spec
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if kind == "json":
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(content.decode("utf-8"))
            tokenizer.encode_special_tokens = True
            tokenizer.no_truncation()
            tokenizer.no_padding()
            letters = {**{chr(b): b for b in range(256) if b not in BYTE_LETTERS}, **{chr(c): b for b, c in BYTE_LETTERS.items()}}
            names = {i: token for token, i in tokenizer.get_vocab().items()}
            self.pieces = [bytes(letters[c] for c in names[i]) if i in names and all(c in letters for c in names[i])
                           else names.get(i, "").encode() for i in range(max(names) + 1)]
            fast = self._ranked(json.loads(content), tokenizer)

            def encode(text: str) -> list[int]:
                if fast is None or OTHER_SCRIPTS.search(text):  # splits may differ in rare letters
                    return tokenizer.encode(" " + text, add_special_tokens=False).ids
                return fast(" " + text)

            self.encode = encode
        elif kind == "model":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                           else model.id_to_piece(i).replace("▁", " ").encode() for i in range(len(model))]
            self.encode = lambda text: model.encode(text, num_threads=1)
        else:
            raise ValueError(f"unknown tokenizer file kind: {kind}")
        self.lengths = np.array([len(p) for p in self.pieces], np.int64)

    def _ranked(self, file: dict, tokenizer):
        """A faster encoder with the same ids, where the file's merges are ordered like its ids."""
        merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"].get("merges", [])]
        ids = [file["model"]["vocab"].get(a + b) for a, b in merges]
        split = file.get("pre_tokenizer") or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or file.get("normalizer") or ids != sorted(set(ids)):
            return None
        import tiktoken

        special = set(tokenizer.get_added_tokens_decoder())
        ranks = {piece: i for i, piece in enumerate(self.pieces) if i not in special}
        return tiktoken.Encoding("ranked", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def squeeze(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def expand(blob, kind) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(blob), kind)


class Aligner:
    """Aligns blocks of documents; ``numbers`` are the printed ids, each with the mark that follows."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        self.numbers = [b"%d%c" % (i, mark) for side, marks in ((a, b",|"), (b, b",;"))
                        for mark in marks for i in range(len(side.pieces))]

    def tokens(self, text: bytes) -> tuple[list[int], list[int]]:
        """Ids of both sides, or none if either doesn't spell the text."""
        if not text:
            return [], []
        whole, found = b" " + text, []
        for side in (self.a, self.b):
            ids = side.encode(text.decode("utf-8", "replace"))
            if b"".join(map(side.pieces.__getitem__, ids)) != whole:
                return [], []
            found.append(ids)
        return found[0], found[1]

    def block(self, number: int, ids: list, texts: list[bytes]) -> tuple[int, list[dict], list[dict]]:
        """The documents of a block with their own figures, and its runs."""
        both = [self.tokens(t) for t in texts]
        counts = np.array([(len(a), len(b)) for a, b in both], np.int64).reshape(-1, 2)
        a, b = (np.fromiter(chain.from_iterable(map(itemgetter(side), both)), np.int64, counts[:, side].sum()) for side in (0, 1))
        del both
        a_end, b_end = self.a.lengths[a].cumsum(), self.b.lengths[b].cumsum()
        a_last, b_last = np.isin(a_end, b_end, assume_unique=True), np.isin(b_end, a_end, assume_unique=True)
        groups = a_end[a_last]

        # The ids as text, in the order of the groups and within a group one side after the other.
        a_at = np.arange(len(a)) + np.append(0, np.flatnonzero(b_last) + 1)[np.searchsorted(groups, a_end)]
        b_at = np.arange(len(b)) + (np.flatnonzero(a_last) + 1)[np.searchsorted(groups, b_end)]
        codes = np.empty(len(a) + len(b), np.int64)
        codes[a_at] = a + len(self.a.pieces) * a_last
        codes[b_at] = b + len(self.b.pieces) * b_last + 2 * len(self.a.pieces)
        printed = list(map(self.numbers.__getitem__, codes.tolist()))

        # Every stretch between neighbouring token ends lies in one token of each side: a link.
        ends = np.sort(np.concatenate([a_end, b_end[~b_last]]), kind="stable")
        pairs = a[np.searchsorted(a_end, ends)] << PAIR | b[np.searchsorted(b_end, ends)]
        a_upto, b_upto = counts[:, 0].cumsum(), counts[:, 1].cumsum()
        bounds = np.append(0, a_end)[a_upto]  # where each document ends
        links, group_ends = np.searchsorted(ends, bounds, "right"), np.searchsorted(groups, bounds, "right")
        documents, token = [], 0
        for place, (doc, n_a, n_b, n_links, n_groups) in enumerate(zip(
                ids, *counts.T.tolist(), np.diff(links, prepend=0).tolist(), np.diff(group_ends, prepend=0).tolist())):
            text = b"".join(printed[token:token + n_a + n_b])[:-1]
            token += n_a + n_b
            documents.append({"place": place, "doc_id": doc, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
                              "groups_sha256": hashlib.sha256(text).hexdigest() if text else ""})
        places = np.repeat(np.arange(len(ids)), np.diff(links, prepend=0))
        return number, documents, self._runs(pairs, places)

    def _runs(self, pairs: np.ndarray, places: np.ndarray) -> list[dict]:
        """(pair, document, times) in order, split by the first side's id."""
        order = np.lexsort((places, pairs))
        pairs, places = pairs[order], places[order]
        new = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (places[1:] != places[:-1]))[:len(pairs)])
        times = np.diff(new, append=len(pairs)).astype(np.uint32)
        pairs, places = pairs[new], places[new].astype(np.uint32)
        runs, part_of = [], (pairs >> PAIR) % PARTS
        for part in range(PARTS):
            rows = np.flatnonzero(part_of == part)
            if len(rows):
                names, spread = np.unique(pairs[rows], return_counts=True)
                runs.append({"part": part, "pairs": squeeze(np.diff(names, prepend=0)), "spread": squeeze(spread.astype(np.uint32)),
                             "places": squeeze(places[rows]), "times": squeeze(times[rows])})
        return runs


def align_blocks(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Blocks of documents with their own figures and their runs."""
    specs = read_tokenizer(first), read_tokenizer(second)
    name = "aligner " + " ".join(map(version_digest, specs))

    def run(stream):
        aligner = worker_state(name, lambda: Aligner(*map(Side, specs)))
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

        def blocks():
            nonlocal number, ids, texts, size
            for batch in stream:
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids.append(doc)
                    texts.append(text.as_py())
                    size += len(texts[-1])
                    if size >= BLOCK_BYTES:
                        yield aligner.block(number, ids, texts)
                        number, ids, texts, size = number + 1, [], [], 0
            if ids:
                yield aligner.block(number, ids, texts)

        for block, documents, runs in blocks():
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([documents], pa.list_(DOCUMENT)), pa.array([runs], pa.list_(RUN))],
                names=["block", "documents", "runs"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(run, BLOCK_SCHEMA)


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One run of all pairs in order, with the sum of their numbers of documents."""
    if len(runs) == 1:
        return runs[0]
    pairs, totals = [], []
    for pair, same in groupby(merge(*(zip(p.tolist(), n.tolist()) for p, n in runs)), key=itemgetter(0)):
        pairs.append(pair)
        totals.append(sum(n for _, n in same))
    return np.array(pairs, np.int64), np.array(totals, np.int64)


def count_pairs(blocks: DataFrame) -> DataFrame:
    """part, pair and the number of documents that hold it."""
    def run(stream):
        waiting: dict[int, list] = {}
        for batch in stream:
            for part, pairs, spread in zip(*(c.to_pylist() for c in batch.columns)):
                runs = waiting.setdefault(part, [])
                runs.append((expand(pairs, np.int64).cumsum(), expand(spread, np.uint32).astype(np.int64)))
                if len(runs) == RUNS:
                    waiting[part] = [merge_runs(runs)]
        for part, runs in waiting.items():
            pairs, totals = merge_runs(runs)
            for at in range(0, len(pairs), 1 << 16):
                some = slice(at, at + (1 << 16))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(pairs[some]), part)), pa.array(pairs[some]), pa.array(totals[some])],
                    names=["part", "pair", "n_docs"])

    runs = blocks.select(F.explode("runs").alias("r")).select("r.part", "r.pairs", "r.spread")
    return (runs.mapInArrow(run, "part long, pair long, n_docs long")
            .groupBy("part", "pair").agg(F.sum("n_docs").alias("n_docs")))


def _give_back(stream):
    """Sums of every document over its links of one part: its counts come first, then the runs."""
    at, pairs, totals, table = None, [], [], None
    for batch in stream:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            part, share, block, pair, n_docs, names, spread, places, times = row
            if (part, share) != at:
                at, pairs, totals, table = (part, share), [], [], None
            if block is None:
                pairs.append(pair)
                totals.append(n_docs)
                continue
            if table is None:
                table, counts = np.array(pairs, np.int64), np.array(totals, np.int64)
                sides = table >> PAIR
                starts = np.flatnonzero(np.append(True, sides[1:] != sides[:-1]))
                best = counts == np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(table)))
                pairs, totals = [], []
            found = np.repeat(np.searchsorted(table, expand(names, np.int64).cumsum()), expand(spread, np.uint32))
            places, times = expand(places, np.uint32), expand(times, np.uint32).astype(np.int64)
            sums = np.zeros((2, int(places.max()) + 1), np.int64)
            np.add.at(sums[0], places, times * best[found])
            np.add.at(sums[1], places, times * counts[found])
            some = np.flatnonzero(sums[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(some), block)), pa.array(some), pa.array(sums[0][some]), pa.array(sums[1][some])],
                names=["block", "place", "n_best", "count_sum"])


def align_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Alignment figures of every document under the tokenizer files ``first`` (A) and ``second`` (B).

    Columns: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    pair is the most common one of its A id in the corpus, ties included),
    count_sum (documents that hold the pair, summed over the links) and
    groups_sha256 (of the groups, as ``a1,a2|b1;a3|b2,b3``).
    """
    blocks = stored(align_blocks(docs, first, second), "aligned-blocks")
    counts = stored(count_pairs(blocks), "pair-counts")
    shares = 1 + blocks.count() // BLOCKS_TOGETHER
    share = F.pmod(F.xxhash64("block"), F.lit(shares))
    runs = blocks.select("block", F.explode("runs").alias("r")).select(
        "r.part", share.alias("share"), "block", F.lit(None).cast("long").alias("pair"),
        F.lit(None).cast("long").alias("n_docs"), "r.pairs", "r.spread", "r.places", "r.times")
    known = counts.select(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share"),
        F.lit(None).cast("long").alias("block"), "pair", "n_docs",
        *[F.lit(None).cast("binary").alias(c) for c in ("pairs", "spread", "places", "times")])
    sums = (known.unionByName(runs).repartition("part", "share")
            .sortWithinPartitions("part", "share", F.asc_nulls_first("block"), "pair")
            .mapInArrow(_give_back, "block long, place long, n_best long, count_sum long")
            .groupBy("block", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    documents = blocks.select("block", F.inline("documents"))
    zero = F.lit(0).cast("long")
    return documents.join(sums, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
