"""Connected groups of sender domains.

Domains are linked when one is a subdomain of the other, or when mail from
both names the same reply-to address.  Groups are the connected components
of those links, found by iterative minimum-label propagation with pointer
jumping: every round is a join and a grouped minimum, the labels are
checkpointed to the shared working folder to cut the lineage, and the loop
ends when no label changes (it always converges; the number of rounds
grows with the logarithm of the longest chain, not with the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def _proper_suffixes(domain):
    labels = F.split(domain, r"\.")
    n = F.size(labels)
    return F.filter(F.transform(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                                lambda i: F.when(i <= n, F.array_join(F.slice(labels, i, n), "."))),
                    lambda s: s.isNotNull())


def domain_links(emails: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, undirected edges) of the sender-domain graph.

    A shared reply-to address links each of its domains to the smallest one
    (a star), which keeps the components while emitting one edge per
    domain instead of every pair.
    """
    domains = emails.select("sender_domain").filter(F.col("sender_domain").isNotNull())
    nodes = domains.distinct().select(F.col("sender_domain").alias("node"))
    suffix = (nodes.select(F.col("node").alias("src"), F.explode(_proper_suffixes(F.col("node"))).alias("dst"))
              .join(nodes.withColumnRenamed("node", "dst"), "dst"))
    reply = F.lower(F.trim(F.col("reply_to")))
    shared = (emails.filter(F.col("sender_domain").isNotNull() & reply.isNotNull())
              .select(reply.alias("_r"), F.col("sender_domain").alias("src")).distinct())
    hubs = shared.groupBy("_r").agg(F.min("src").alias("dst"))
    star = shared.join(hubs, "_r").select("src", "dst").filter(F.col("src") != F.col("dst"))
    one_way = suffix.select("src", "dst").unionByName(star)
    edges = one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    return nodes, edges


def connected_groups(nodes: DataFrame, edges: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """``node`` and ``group_id`` (the smallest node of its component)."""
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    edges = edges.checkpoint()
    while True:
        spread = (edges.join(labels.withColumnRenamed("node", "dst"), "dst")
                  .select(F.col("src").alias("node"), "label")
                  .unionByName(labels)
                  .groupBy("node").agg(F.min("label").alias("label"))
                  .checkpoint())
        parents = spread.select(F.col("node").alias("label"), F.col("label").alias("_parent"))
        jumped = (spread.join(parents, "label", "left")
                  .select("node", F.least(F.col("label"), F.coalesce("_parent", "label")).alias("label")))
        fresh = jumped.checkpoint()
        before = labels.withColumnRenamed("label", "_before")
        changed = (fresh.join(before, "node").filter(F.col("label") != F.col("_before")).limit(1).count())
        labels = fresh
        if changed == 0:
            return labels.withColumnRenamed("label", "group_id")


def brand_domain_groups(emails: DataFrame) -> DataFrame:
    """One row per sender domain with its group (smallest domain) and the group's size."""
    nodes, edges = domain_links(emails)
    groups = connected_groups(nodes, edges)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    return (groups.join(sizes, "group_id")
            .select(F.col("node").alias("sender_domain"), "group_id", "size"))
