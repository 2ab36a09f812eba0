"""Near-duplicate embeddings found with spherical-cap filters.

Filters are random directions; a vector passes those whose cosine with it
exceeds a threshold, and similar vectors pass many of the same ones.  The
directions form a product code: each joins one short random vector per half
of the dimensions, so that all exceeding directions of a vector are listed
from two short score lists without trying every combination.  A random
rotation comes first, so that both halves hold about the same weight of any
vector, sparse and padded ones too.  Vectors that share a filter are compared
exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .components import component_of

SEED = 11
PER_FILTER = 16  # unrelated vectors that a filter may hold, at any size of the input
SHARED = 20  # filters that two vectors just similar enough share on average
DIM_SHIFT = 44  # filter numbers hold the dimension above this bit
BLOCK = 1024  # vectors compared at once; larger filters are split into pairs of blocks


class CapFilters:
    """The filters for vectors of one dimension, made for ``n`` vectors and cosines from ``similarity``."""

    def __init__(self, dim: int, n: int, similarity: float):
        rng = np.random.default_rng([SEED, dim])
        self.dim = max(dim, 2)
        share = min(0.25, PER_FILTER / max(n, 1))
        # Cosine of a random direction: density (1 - x^2)^((dim - 3) / 2).
        x = np.linspace(-1, 1, 200_001)
        x = (x[1:] + x[:-1]) / 2
        density = (1 - x * x) ** ((self.dim - 3) / 2)
        above = np.cumsum(density[::-1])[::-1] / density.sum()
        first = np.searchsorted(-above, -share)
        self.least = float(x[min(first, len(x) - 1)])
        tail = rng.choice(x[first:], 20_000, p=density[first:] / density[first:].sum())
        side = rng.standard_normal((20_000, self.dim - 1))
        side = side[:, 0] / np.linalg.norm(side, axis=1)
        both = np.mean(similarity * tail + np.sqrt((1 - similarity ** 2) * (1 - tail ** 2)) * side >= self.least)
        count = SHARED / max(both, 1e-3) / share
        self.split = self.dim // 2 if self.dim >= 8 else self.dim
        size = int(np.ceil(count ** 0.5)) if self.dim >= 8 else int(np.ceil(count))
        self.left = self._directions(rng, size, self.split)
        self.right = self._directions(rng, size, self.dim - self.split) if self.dim >= 8 else np.zeros((1, 0))
        self.left *= (self.split / self.dim) ** 0.5
        self.right *= ((self.dim - self.split) / self.dim) ** 0.5
        turned, signs = np.linalg.qr(np.random.default_rng([SEED, dim, 1]).standard_normal((self.dim, self.dim)))
        self.rotation = turned * np.sign(np.diag(signs))

    @staticmethod
    def _directions(rng, size, dim):
        out = rng.standard_normal((size, dim))
        return out / np.linalg.norm(out, axis=1, keepdims=True)

    def passed(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The numbers of all filters that each unit vector passes, in ascending order."""
        if vectors.shape[1] < self.dim:
            vectors = np.pad(vectors, ((0, 0), (0, self.dim - vectors.shape[1])))
        vectors = vectors @ self.rotation
        lefts, rights = vectors[:, :self.split] @ self.left.T, vectors[:, self.split:] @ self.right.T
        out = []
        for a, b in zip(lefts, rights):
            order = np.argsort(-b)
            able = np.flatnonzero(a >= self.least - b[order[0]])
            counts = np.searchsorted(-b[order], -(self.least - a[able]), side="right")
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            out.append(np.sort(np.repeat(able, counts) * len(b) + order[within]))
        return out


def units(vectors: np.ndarray) -> np.ndarray:
    """The rows at length one, in double precision and safe from overflow."""
    v = vectors.astype(np.float64)
    v /= np.abs(v).max(1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def pack_vector(vector: list[float]) -> bytes:
    """The vector's bytes, in single precision where that loses nothing."""
    double = np.asarray(vector, np.float64)
    with np.errstate(over="ignore"):
        single = double.astype(np.float32)
    return (single if (single == double).all() else double).tobytes()


def unpack_vectors(packed: list[bytes], dim: int) -> np.ndarray:
    if len({len(p) for p in packed}) == 1:
        kind = np.float32 if len(packed[0]) == 4 * dim else np.float64
        return np.frombuffer(b"".join(packed), kind).reshape(-1, dim).astype(np.float64)
    return np.concatenate([unpack_vectors([p], dim) for p in packed])


def _decode(classes: DataFrame, n: int, similarity: float) -> DataFrame:
    """Adds ``filters``: the filters passed, numbered apart for each dimension."""
    def run(stream):
        codes = {}
        for batch in stream:
            vectors = batch.column(2).to_pylist()
            passed = [None] * len(vectors)
            for dim in {len(v) for v in vectors}:
                if dim not in codes:
                    codes[dim] = CapFilters(dim, n, similarity)
                rows = [i for i, v in enumerate(vectors) if len(v) == dim]
                found = codes[dim].passed(units(np.array([vectors[i] for i in rows])))
                for i, filters in zip(rows, found):
                    passed[i] = filters + (dim << DIM_SHIFT)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(pack_vector, vectors), pa.binary()),
                 pa.array(passed, pa.list_(pa.int64()))], names=["member", "copies", "vector", "filters"])

    return (classes.select("member", "copies", "vector")
            .mapInArrow(run, "member long, copies long, vector binary, filters array<long>"))


def _roots(linked: np.ndarray) -> np.ndarray:
    """The smallest row number reachable from each row over links."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label, len(label)).min(1))
        least = np.minimum(least, least[least])
        if (least == label).all():
            return label
        label = least


def compare_bucket(members, copies, vectors, filters, here: int, sides, similarity: float):
    """(member, links, root) of those with links among the unit vectors that passed filter ``here``.

    A pair that shares several filters counts only in the first of them;
    ``sides`` numbers the blocks when a large filter is compared block by
    block, where only pairs across the two blocks count.
    """
    linked = vectors @ vectors.T >= similarity
    np.fill_diagonal(linked, False)
    if sides.min() != sides.max():
        linked &= sides[:, None] != sides[None, :]
    rows = np.flatnonzero(linked.any(1))
    if not len(rows):
        return
    linked = linked[np.ix_(rows, rows)]
    earlier = [filters[r][filters[r] < here] for r in rows]
    owner = np.repeat(np.arange(len(rows)), [len(e) for e in earlier])
    names, index, times = np.unique(np.concatenate(earlier), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times > 1)
    place = np.full(len(names), -1)
    place[shared] = np.arange(len(shared))
    inside = place[index] >= 0
    passes = np.zeros((len(rows), len(shared)), np.float32)
    passes[owner[inside], place[index][inside]] = 1
    first_here = linked & (passes @ passes.T == 0)
    links = first_here @ copies[rows]
    smallest = members[rows]
    order = np.argsort(smallest)
    roots = np.empty(len(rows), np.int64)
    roots[order] = smallest[order][_roots(linked[np.ix_(order, order)])]
    yield from zip(smallest.tolist(), links.tolist(), roots.tolist())


def _link_batch(rows) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["member", "links", "root"])


def _compare(buckets: DataFrame, similarity: float) -> DataFrame:
    """Runs ``compare_bucket`` on every bucket of sorted partitions, one in memory at a time."""
    def run(stream):
        held, key = [], None

        def found():
            if len(held) < 2:
                return
            members, copies, packed, filters, sides = zip(*held)
            vectors = units(unpack_vectors(packed, key[0] >> DIM_SHIFT))
            yield from compare_bucket(np.array(members), np.array(copies), vectors, filters, key[0], np.array(sides), similarity)

        for batch in stream:
            names = batch.schema.names
            keys = zip(*(batch.column(names.index(c)).to_pylist() for c in ("filter", "a", "b")))
            lists = batch.column(names.index("filters"))
            ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
            filters = [flat[i:j] for i, j in zip(ends[:-1], ends[1:])]
            members, copies, packed, sides = (batch.column(names.index(c)).to_pylist() for c in ("member", "copies", "vector", "side"))
            out = []
            for k, row in zip(keys, zip(members, copies, packed, filters, sides)):
                if k != key:
                    out += found()
                    held, key = [], k
                held.append(row)
            yield _link_batch(out)
        yield _link_batch(found())

    return buckets.mapInArrow(run, "member long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector, linked at a cosine of ``similarity`` or more.

    n_links counts the other vectors linked directly, component_id is the
    smallest vec_id reachable over links, and ``kept`` marks the vector that
    represents its component.  Vectors that are NULL, empty or zero, or hold
    NULL or non-finite components, link with nothing; nor do vectors of
    different dimensions.  Rows that repeat a vec_id with the same vector are
    one vector.  Only ``vec_id`` and ``embedding`` are read.

    Links are never false, but some are missed: vectors of exactly the least
    similarity share up to twenty filters on average, and three or four in a
    hundred such pairs share none (64 dimensions, 20,000 vectors); more
    similar vectors share more.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = (vectors.select("vec_id", vector.alias("vector"))
            .withColumn("usable", F.coalesce(fine & F.exists("vector", lambda x: x != 0), F.lit(False)))
            .withColumn("key", F.when(F.col("usable"), F.struct(F.xxhash64("vector").alias("a"),
                                                                F.xxhash64(F.lit(SEED), "vector").alias("b")))))
    ids = rows.select("vec_id", "key").distinct().checkpoint()
    classes = (rows.filter("usable and vec_id is not null").groupBy("key")
               .agg(F.min("vec_id").alias("member"), F.count_distinct("vec_id").alias("copies"), F.first("vector").alias("vector"))
               .checkpoint())
    decoded = _decode(classes, classes.count(), similarity).checkpoint()

    passed = decoded.select("member", F.explode("filters").alias("filter"))
    sizes = passed.groupBy("filter").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    blocks = F.ceil(F.col("_n") / BLOCK).cast("int")
    placed = (passed.join(sizes, "filter")
              .withColumn("side", F.pmod(F.xxhash64("member"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("filter", F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b"), "member", "side"))
    buckets = (placed.join(decoded, "member")
               .select("filter", "a", "b", "member", "copies", "vector", "filters", "side")
               .repartition("filter", "a", "b").sortWithinPartitions("filter", "a", "b"))
    found = _compare(buckets, similarity).checkpoint()

    groups = component_of(found.select(F.col("member").alias("src"), F.col("root").alias("dst")))
    groups = groups.withColumnRenamed("node", "member")
    links = found.groupBy("member").agg(F.sum("links").alias("links"))
    known = (classes.select("key", "member", "copies").join(links, "member", "left").join(groups, "member", "left")
             .select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "member").alias("component_id")))
    return (ids.join(known, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
