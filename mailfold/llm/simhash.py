"""SimHash near-duplicates found through tables of distances to reference fingerprints.

By the triangle inequality two fingerprints that differ in at most ``d``
bits have distances to any reference that differ by at most ``d``.  The
references come in families: those of one band have set bits only inside
that band of sixteen bits, so that, relative to the all-zero reference, their
distances depend on that band alone.  Two differing bits touch at most two of
the four bands; similar fingerprints therefore agree exactly in the distance
table of some pair of bands, which is the key that brings candidates
together.  Candidates whose tables differ by more than the limit anywhere are
discarded, and the survivors are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .batches import map_texts
from .components import component_of

SEED = 42
BANDS, BAND_BITS, PER_BAND = 4, 16, 12
LIMIT = 2  # differing bits between linked fingerprints; the bands above are made for it
SMALL_BUCKET = 64  # larger buckets are linked through shared neighbours instead of pair by pair
BLOCK = 1 << 15  # shingles hashed at once


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed long (words lower-cased in ASCII only)."""
    words = text.lower().split()
    if not words:
        return 0
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    total = max(1, len(words) - shingle + 1)
    for first in range(0, total, BLOCK):
        part = words[first:first + BLOCK + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([digest(g, SEED) for g in grams], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def references() -> np.ndarray:
    """The reference fingerprints: zero first, then twelve random halves of each band."""
    pick = np.random.default_rng(SEED)
    out = [0]
    for band in range(BANDS):
        for _ in range(PER_BAND):
            bits = pick.choice(BAND_BITS, BAND_BITS // 2, replace=False)
            out.append(sum(1 << (band * BAND_BITS + int(b)) for b in bits))
    return np.array(out, np.uint64)


def distance_table(prints: np.ndarray, refs: np.ndarray) -> np.ndarray:
    """Hamming distances of every fingerprint to every reference."""
    return np.bitwise_count(prints[:, None] ^ refs[None, :]).astype(np.int16)


def band_keys(table: np.ndarray) -> np.ndarray:
    """One key per pair of bands: equal wherever the two bands' distances are equal."""
    relative = (table[:, 1:] - table[:, :1]).astype(np.int64).reshape(-1, BANDS, PER_BAND)
    mix = np.random.default_rng(SEED + 1).integers(1, 1 << 62, (BANDS, PER_BAND), dtype=np.int64) | 1
    band = (relative * mix).sum(2)
    return np.stack([band[:, a] * 3 + band[:, b] * 5 + i for i, (a, b) in enumerate(combinations(range(BANDS), 2))], 1)


def fingerprints(docs: DataFrame, shingle: int = 3, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns and fingerprint (long) of every document row; a NULL text counts as empty."""
    return map_texts(docs, lambda: lambda text: (fingerprint(text, shingle),), "fingerprint long", keep)


def _bucket_keys(prints: DataFrame) -> DataFrame:
    def run(stream):
        refs = references()
        for batch in stream:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            keys = band_keys(distance_table(values.view(np.uint64), refs))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), pa.array(np.repeat(values, keys.shape[1]))], names=["bucket", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(run, "bucket long, fingerprint long")


def _verified_links(buckets: DataFrame) -> DataFrame:
    """Links inside buckets of bounded size, which lie together and in order within each partition."""
    def run(stream):
        refs = references()
        rest = np.zeros((0, 2), np.int64)

        def link(rows):
            keys, prints = rows[:, 0], rows[:, 1].view(np.uint64)
            table = distance_table(prints, refs)
            for step in range(1, len(rows)):
                at = np.flatnonzero(keys[step:] == keys[:-step])
                if not len(at):
                    break
                at = at[np.abs(table[at] - table[at + step]).max(1) <= LIMIT]
                at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= LIMIT]
                if len(at):
                    yield pa.RecordBatch.from_arrays([pa.array(rows[at, 1]), pa.array(rows[at + step, 1])],
                                                     names=["src", "dst"])

        for batch in stream:
            new = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(2)], 1)
            rows = np.concatenate([rest, new])
            open_from = np.searchsorted(rows[:, 0], rows[-1, 0]) if len(rows) else 0
            rest = np.ascontiguousarray(rows[open_from:])
            yield from link(np.ascontiguousarray(rows[:open_from]))
        yield from link(rest)

    return buckets.mapInArrow(run, "src long, dst long")


def _shared_neighbour_links(prints: DataFrame) -> DataFrame:
    """All fingerprints within one bit of a common value lie within two bits of each other, and
    every such pair has a common value; each links to the smallest around that value."""
    near = F.array(F.col("fingerprint"),
                   *[F.col("fingerprint").bitwiseXOR(F.shiftleft(F.lit(1).cast("long"), i)) for i in range(64)])
    around = prints.select("fingerprint", F.explode(near).alias("middle"))
    hubs = around.groupBy("middle").agg(F.min("fingerprint").alias("dst"), F.max("fingerprint").alias("_far"))
    return (around.join(hubs.filter(F.col("dst") != F.col("_far")), "middle")
            .filter(F.col("fingerprint") != F.col("dst"))
            .select(F.col("fingerprint").alias("src"), "dst").distinct())


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """src and dst of links that join all distinct fingerprints differing in at most two bits."""
    keyed = _bucket_keys(prints)
    sizes = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    shared = keyed.join(sizes, "bucket").checkpoint()
    small = (shared.filter(F.col("_n") <= SMALL_BUCKET).select("bucket", "fingerprint")
             .repartition("bucket").sortWithinPartitions("bucket"))
    large = shared.filter(F.col("_n") > SMALL_BUCKET).select("fingerprint").distinct()
    return _verified_links(small).unionByName(_shared_neighbour_links(large)).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every document row.

    Documents whose fingerprints differ in at most two bits are linked;
    component_id is the smallest doc_id reachable over links.  Texts without
    words have fingerprint zero and link like any other; NULL texts count as
    empty.  Repeated rows each get a row.  A row whose doc_id is NULL takes no
    part in naming groups, but reports the group that its text falls in (NULL
    if it has no identified member).  Only ``doc_id`` and ``text`` are read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = component_of(fingerprint_links(classes))
    members = classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = members.groupBy("component").agg(F.min("first_id").alias("least")).filter(F.col("component").isNotNull())
    labels = (members.join(named, "component", "left")
              .select("fingerprint", F.coalesce("least", "first_id").alias("component_id")))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The documents without near-copies: of each group one row stays, one of its smallest doc_id.

    All columns are returned as they are.  Groups are made of texts, not of ids, so
    unrelated texts that share a doc_id all stay; of different texts in one group with
    the same smallest doc_id a hash chooses.  Rows without a doc_id stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.filter("doc_id is not null").select("doc_id", "text", F.xxhash64("text").alias("version"))
    prints = fingerprints(texts, shingle, ("doc_id", "version")).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min(F.struct("doc_id", "version")).alias("_first")).checkpoint()
    groups = component_of(fingerprint_links(classes)).withColumnRenamed("node", "fingerprint")
    keepers = (classes.join(groups, "fingerprint", "left").groupBy(F.coalesce("component", "fingerprint"))
               .agg(F.min("_first").alias("_first")).select("_first.*"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), row)
    kept = rows.join(keepers, ["doc_id", "version"], "left_semi").groupBy("doc_id", "version").agg(F.first("_row").alias("_row"))
    return kept.select("_row.*").unionByName(rows.filter("doc_id is null").select("_row.*"))
