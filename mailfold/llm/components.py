"""Connected components by alternating star contractions.

A round links every node's larger neighbours to the smallest node it knows,
then does the same among its smaller neighbours, until each component is a
star around its smallest node.  The number of rounds grows with the logarithm
of the nodes.  Rounds consist of minima and joins, both of which Spark spreads
for a node with very many links, and each ends in a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def component_of(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) of every node in ``links`` (src, dst)."""
    ensure_checkpoint_dir(links.sparkSession)
    stars = (links.filter("src != dst")
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint())
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")), F.bit_xor(F.xxhash64("dst", "src"))).first()
        if state == seen:
            return stars.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
                stars.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())
        seen = state
        both = stars.unionByName(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("_m")).select("src", F.least("src", "_m").alias("_m"))
        large = both.filter("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
        large = large.distinct()
        lower = large.groupBy("src").agg(F.min("dst").alias("_m"))
        small = large.join(lower, "src").filter("dst != _m").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
        stars = small.unionByName(lower.withColumnRenamed("_m", "dst")).distinct().checkpoint()
