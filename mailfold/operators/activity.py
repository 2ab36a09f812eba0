"""Engagement state: which senders are due for engagement and which confirmations are open.

The state table holds one row per (domain, engagement type) with a count,
the last activity and, for confirmations, the confirmed email ids.  Folding
new activity into it is a grouped aggregate over the union of state and
events, so it never needs a row-by-row update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .brands import one_row_join


def activity_due(emails: DataFrame, state: DataFrame, confirmations: DataFrame, as_of,
                 interval_days: int = 7) -> DataFrame:
    """Engagement rows per sender domain and confirmation rows per confirmation message.

    A domain is due with no engagement state, no last activity, or one at
    least ``interval_days`` whole days old.  A confirmation is open unless its
    id is recorded under its domain's confirmation state.
    """
    now = F.lit(as_of).cast("timestamp")
    candidates = emails.select(F.col("sender_domain")).filter(F.col("sender_domain").isNotNull()).distinct()
    engaged = (state.filter(F.col("engagement_type") == "engagement")
               .groupBy(F.col("brand_domain").alias("sender_domain"))
               .agg(F.max("last_activity").alias("_last"), F.lit(True).alias("_known")))
    cutoff = now - F.expr(f"INTERVAL {int(interval_days)} DAYS")
    due = F.col("_known").isNull() | F.col("_last").isNull() | (F.col("_last") <= cutoff)
    engagement = (candidates.join(engaged, "sender_domain", "left")
                  .select(F.lit("engagement").alias("kind"), "sender_domain",
                          F.lit(None).cast("string").alias("email_id"), due.alias("due")))
    confirmed = (state.filter(F.col("engagement_type") == "confirmation")
                 .select(F.col("brand_domain").alias("sender_domain"), F.explode("email_ids").alias("email_id"))
                 .distinct().withColumn("_done", F.lit(True)))
    confirmation = (confirmations.select("sender_domain", "email_id")
                    .join(confirmed, ["sender_domain", "email_id"], "left")
                    .select(F.lit("confirmation").alias("kind"), "sender_domain", "email_id",
                            F.col("_done").isNull().alias("due")))
    return engagement.unionByName(confirmation)


def activity_summary(state: DataFrame) -> DataFrame:
    """Rows, activity totals per type and confirmed email ids."""
    t = F.col("engagement_type")
    return state.agg(
        F.count(F.lit(1)).alias("domains"),
        F.coalesce(F.sum(F.when(t == "engagement", F.col("activity_count"))), F.lit(0)).cast("long")
        .alias("engagement_total"),
        F.coalesce(F.sum(F.when(t == "confirmation", F.col("activity_count"))), F.lit(0)).cast("long")
        .alias("confirmation_total"),
        F.coalesce(F.sum(F.when((t == "confirmation") & F.col("email_ids").isNotNull(), F.size("email_ids"))),
                   F.lit(0)).cast("long").alias("confirmed_emails"))


def apply_activity(state: DataFrame, events: DataFrame) -> DataFrame:
    """Fold successful activity events into the state.

    ``events`` has brand_domain, engagement_type, activity_at, url and
    email_id.  Counts add up, the latest event sets the last activity and
    URL, and confirmation events add their email ids.
    """
    summed = (events.groupBy("brand_domain", "engagement_type")
              .agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct("activity_at", "url")).alias("_l"),
                   F.collect_set(F.when(F.col("engagement_type") == "confirmation", F.col("email_id"))).alias("_ids")))
    merged = state.join(summed, ["brand_domain", "engagement_type"], "full_outer")
    newer = F.col("_l.activity_at").isNotNull() & (F.col("last_activity").isNull()
                                                   | (F.col("_l.activity_at") >= F.col("last_activity")))
    return merged.select(
        "brand_domain", "engagement_type",
        (F.coalesce("activity_count", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("long").alias("activity_count"),
        F.when(newer, F.col("_l.activity_at")).otherwise(F.col("last_activity")).alias("last_activity"),
        F.when(newer, F.col("_l.url")).otherwise(F.col("last_url")).alias("last_url"),
        F.array_distinct(F.concat(F.coalesce("email_ids", F.array().cast("array<string>")),
                                  F.coalesce("_ids", F.array().cast("array<string>")))).alias("email_ids"))
