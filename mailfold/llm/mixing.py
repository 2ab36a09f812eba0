"""Mixing sources to target weights by capped water-filling.

A corpus is mixed to a given number of words.  Sources share them by weight,
but none is repeated more than ``max_epochs`` times: a source that would be
is clamped there and its excess is shared again by weight among the others,
until no source is above its cap.  Documents are then taken as often as their
source's whole epochs, plus once more for a seeded share of them that makes
up the fraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.ranking import global_row_number
from ..session import ensure_checkpoint_dir, fresh_dir

WORD = r"[^\x20\x09-\x0D]+"
SLICE_SHIFT = 51  # the top 12 of 63 bits: 4096 slices of each source


def _draw(seed: int):
    """A seeded number in [0, 2^63) for each document id."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)


def document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    """doc_id, source, words of the text (NULL text: 0) and the document's draw."""
    words = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", words.alias("size"), _draw(seed).alias("draw"))


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Adds ``weight``: the given weights in turn over the sources by code point, NULL last."""
    ranked = global_row_number(sources, [F.col("source").asc_nulls_last()], "_rank")
    pick = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("_rank") - 1, F.lit(len(weights))))
    return ranked.withColumn("weight", pick).drop("_rank")


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to source, source_size and weight: the share of ``total`` words of each source.

    Every step is one small aggregate: the words left for the sources below
    their caps, divided by those sources' weight, give the level that may
    push further sources to their caps.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        left = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)).alias("capped"),
                           F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if not left["open"]:
            break
        new = (total - left["capped"]) / left["open"]
        if new <= level * (1 + 1e-12):
            break
        level = new
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)) if left["open"] else cap)


def _cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Whole epochs of each source, and the draw up to which documents are taken once more.

    The draw is found in two steps, so that no task sorts a whole source:
    words are summed by slices of the draw, and only the documents of the one
    slice in which the fraction ends are put in order.
    """
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    need = targets.withColumn("epochs", epochs).withColumn("need", F.col("target") - F.col("epochs") * F.col("source_size"))
    need = need.select(F.col("source").alias("_source"), "epochs", "need")
    slices = sizes.groupBy("source", F.shiftright("draw", SLICE_SHIFT).alias("slice")).agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("slice")
    ends = (slices.withColumn("before", F.sum("words").over(upto) - F.col("words"))
            .join(need, F.col("source").eqNullSafe(F.col("_source")))
            .filter(F.col("before") < F.col("need"))
            .groupBy("_source").agg(F.max_by(F.struct("slice", "before", "need"), "slice").alias("end")))
    last = sizes.join(ends, F.col("source").eqNullSafe(F.col("_source"))
                      & (F.shiftright("draw", SLICE_SHIFT) == F.col("end.slice")))
    inside = last.groupBy("_source", "draw", "end").agg(F.sum("size").alias("words"))
    in_order = Window.partitionBy("_source").orderBy("draw")
    middle = F.col("end.before") + F.sum("words").over(in_order) - F.col("words") / 2
    cuts = (inside.withColumn("middle", middle).groupBy("_source")
            .agg(F.max(F.when(F.col("middle") <= F.col("end.need"), F.col("draw"))).alias("cut"),
                 (F.shiftleft(F.max("end.slice"), SLICE_SHIFT) - 1).alias("below")))
    cuts = cuts.select(F.col("_source").alias("_cut_source"), F.coalesce("cut", "below").alias("cut"))
    return (need.join(cuts, F.col("_source").eqNullSafe(F.col("_cut_source")), "left")
            .select("_source", "epochs", F.coalesce("cut", F.lit(-1).cast("long")).alias("cut")))


def plan_mix(docs: DataFrame, weights=(5, 2, 1), share: float = 1.5, max_epochs: float = 2.0,
             seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """(sizes, plan): the documents' sizes, and per source its size, target, epochs and cut.

    The plan is written to the shared folder and read back: Spark then knows
    its size, and sends it to all tasks only if it is small.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sizes = document_sizes(docs, seed).checkpoint()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = cyclic_weights(totals, weights).checkpoint()
    total = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    targets = water_fill(weighted, total, max_epochs)
    plan = targets.join(_cuts(sizes, targets), F.col("source").eqNullSafe(F.col("_source"))).drop("source")
    path = fresh_dir(spark, "mix-plan")
    plan.coalesce(1).write.parquet(path)
    return sizes, spark.read.parquet(path)


def _copies():
    return F.col("epochs") + F.when(F.col("draw") <= F.col("cut"), 1).otherwise(0)


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """Per document row: doc_id, source, size, source_size, target (its source's), copies and taken words.

    A NULL source is a source of its own, ordered last; a NULL text has size
    0.  Repeated rows are drawn alike.  Documents of size 0 count no words,
    however often they are taken.
    """
    sizes, plan = plan_mix(docs, **options)
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", _copies())
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).cast("long").alias("taken")))


def mix_documents(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mixed corpus: each document row as often as the mix takes it, with its columns as they are."""
    _, plan = plan_mix(docs, seed=seed, **options)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                       F.col("source").alias("_s"), _draw(seed).alias("draw"))
    return (rows.join(plan, F.col("_s").eqNullSafe(F.col("_source")))
            .withColumn("_copies", _copies().cast("int")).filter("_copies > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select("_row.*"))
