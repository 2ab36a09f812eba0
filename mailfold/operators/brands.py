"""Brand names and per-brand rollups of the mail we receive.

Rollups aggregate in two levels (per domain and mailbox, then per domain)
so a hot sender domain is pre-aggregated inside each task before anything
is shuffled.  Example lists are bounded per group with a ranked window,
which Spark plans as a per-task group limit ahead of the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import rules
from ..functions.domains import display_brand, domain_brand
from ..functions.text import or_empty, strip, title_case
from . import classify
from .revenue import revenue_band


def derive_brand_names(emails: DataFrame) -> DataFrame:
    """Display brand of every distinct non-null sender domain."""
    domains = emails.select("sender_domain").filter(F.col("sender_domain").isNotNull()).distinct()
    return domains.select("sender_domain", display_brand(F.col("sender_domain")).alias("brand_name"))


def _local_part_brand(address: Column) -> Column:
    local = F.substring_index(address, "@", 1)
    named = title_case(F.translate(local, "._", "  "))
    return F.when((local != "") & ~local.isin(*rules.GENERIC_LOCAL_PARTS), named)


def resolve_brands(analyses: DataFrame) -> DataFrame:
    """Best brand per annotated message and the rule that gave it.

    In order: the annotated brand (unless ``unknown``), the domain brand,
    the sender's local part unless generic, and the raw sender domain.
    """
    annotated = strip(F.col("brand_name"))
    annotated = F.when((annotated != "") & (annotated != "unknown"), annotated)
    by_domain = domain_brand(F.col("sender_domain"))
    by_local = _local_part_brand(F.col("sender_email"))
    brand = F.coalesce(annotated, by_domain, by_local, F.col("sender_domain"))
    source = (F.when(annotated.isNotNull(), "annotation").when(by_domain.isNotNull(), "domain")
              .when(by_local.isNotNull(), "local").otherwise("raw"))
    return analyses.select("email_id", "sender_email", brand.alias("brand"), source.alias("source"))


def _first_key(date: Column, tie: Column) -> Column:
    """Ordering key: dates ascending with NULL dates last, then the tie-breaker."""
    return F.struct(date.isNull().alias("_late"), date.alias("_at"), tie.alias("_tie"))


def brand_rollup(emails: DataFrame, examples: int = 3, example_chars: int = 60) -> DataFrame:
    """Per sender domain: brand, volume, receiving mailboxes, per-mailbox counts and examples."""
    mail = emails.filter(F.col("sender_domain").isNotNull())
    per_mailbox = (mail.groupBy("sender_domain", "mailbox_email")
                   .agg(F.count(F.lit(1)).alias("n")))
    mailboxes = (per_mailbox.groupBy("sender_domain")
                 .agg(F.sum("n").alias("total"),
                      F.array_sort(F.collect_list(F.struct("mailbox_email", "n"))).alias("_boxes")))
    mailboxes = mailboxes.select(
        "sender_domain", F.col("total").cast("long"),
        F.transform("_boxes", lambda b: b["mailbox_email"]).alias("mailboxes"),
        F.size("_boxes").cast("long").alias("mailbox_count"),
        F.array_join(F.transform("_boxes", lambda b: F.concat(b["mailbox_email"], F.lit(":"),
                                                                b["n"].cast("string"))), "; ")
        .alias("mailbox_counts"))
    cut = F.substring(F.col("subject"), 1, example_chars)
    firsts = (mail.filter(F.col("subject").isNotNull() & (F.col("subject") != ""))
              .groupBy("sender_domain", cut.alias("example"))
              .agg(F.min(_first_key(F.col("date_received"), F.col("email_id"))).alias("_key")))
    ranked = firsts.withColumn("_n", F.row_number().over(
        Window.partitionBy("sender_domain").orderBy("_key", "example")))
    picked = (ranked.filter(F.col("_n") <= examples)
              .groupBy("sender_domain")
              .agg(F.array_sort(F.collect_list(F.struct("_n", "example"))).alias("_ex"))
              .select("sender_domain", F.transform("_ex", lambda e: e["example"]).alias("examples")))
    return (mailboxes.join(picked, "sender_domain", "left")
            .select("sender_domain", display_brand(F.col("sender_domain")).alias("brand_name"),
                    "total", "mailboxes", "mailbox_count", "mailbox_counts",
                    F.coalesce("examples", F.array().cast("array<string>")).alias("examples")))


def domain_volumes(emails: DataFrame) -> DataFrame:
    """Rows per non-null sender domain."""
    return (emails.filter(F.col("sender_domain").isNotNull())
            .groupBy("sender_domain").agg(F.count(F.lit(1)).alias("total")))


def upper_median(values: DataFrame, column: str) -> DataFrame:
    """The upper middle value of ``column`` (for 1, 2, 5, 9 it is 5), exactly.

    Works on the histogram of distinct values, whose size is bounded by the
    square root of twice the total when the values are counts, so the final
    ordered pass sees a small table rather than every row.
    """
    hist = values.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    order = Window.partitionBy(F.lit(1)).orderBy("v")
    running = (hist.withColumn("_cum", F.sum("c").over(order.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_n", F.sum("c").over(Window.partitionBy(F.lit(1)))))
    return (running.filter(F.col("_cum") > F.floor(F.col("_n") / 2))
            .agg(F.min("v").alias("median")))


def brand_volume_distribution(emails: DataFrame) -> DataFrame:
    """How volume spreads across brands: count, sum, mean, upper median, max and buckets."""
    totals = domain_volumes(emails)
    t = F.col("total")
    stats = totals.agg(
        F.count(F.lit(1)).alias("brands"),
        F.coalesce(F.sum(t), F.lit(0)).cast("long").alias("emails"),
        F.avg(t).alias("avg"),
        F.max(t).cast("long").alias("max"),
        F.count_if(t == 1).alias("one"),
        F.count_if((t >= 2) & (t <= 5)).alias("two_to_five"),
        F.count_if((t >= 6) & (t <= 10)).alias("six_to_ten"),
        F.count_if(t > 10).alias("over_ten"),
        F.count_if(t >= 5).alias("at_least_5"),
        F.count_if(t >= 10).alias("at_least_10"),
    )
    median = upper_median(totals, "total")
    joined = one_row_join(stats, median)
    return joined.select("brands", "emails", "avg", F.col("median").cast("long"), "max", "one",
                         "two_to_five", "six_to_ten", "over_ten", "at_least_5", "at_least_10")


def one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put the columns of two single-row results side by side (an equi-join on a constant key)."""
    return (left.withColumn("_one", F.lit(1))
            .join(F.broadcast(right.withColumn("_one", F.lit(1))), "_one", "left").drop("_one"))


def brand_profile(legacy: DataFrame) -> DataFrame:
    """Per annotated brand and domain: messages, first and last processing time, mean scores."""
    valid = lambda c: F.col(c).isNotNull() & (F.col(c) != "") & (F.col(c) != "unknown")
    return (legacy.filter(valid("brand_name") & valid("sender_domain"))
            .groupBy("brand_name", "sender_domain")
            .agg(F.count(F.lit(1)).alias("emails"),
                 F.min("processing_timestamp").alias("first_seen"),
                 F.max("processing_timestamp").alias("last_seen"),
                 F.round(F.avg(F.coalesce("design_quality_score", F.lit(0))), 1).alias("avg_design"),
                 F.round(F.avg(F.coalesce("professional_score", F.lit(0))), 1).alias("avg_professional")))


def sender_census(emails: DataFrame) -> DataFrame:
    """Per sender domain: volume, the earliest subject (50 characters) and any permissive pass."""
    key = _first_key(F.col("date_received"), F.col("email_id"))
    return (emails.filter(F.col("sender_domain").isNotNull())
            .groupBy("sender_domain")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.substring(F.min_by("subject", key), 1, 50).alias("first_subject"),
                 F.bool_or(classify.permissive_gate(F.col("sender_email"), F.col("subject")))
                 .alias("any_marketing")))


def brand_benchmark(mart: DataFrame) -> DataFrame:
    """Each store's campaigns beside those of the stores in its revenue band.

    ``mart`` carries store_id, estimated_revenue (cents), ``discount`` and
    personalization_used.  A band may hold most stores, so ranks come from the
    number of stores at each campaign count: running sums inside blocks of
    counts (by powers of two), and for each band the few blocks above.
    """
    band = revenue_band(F.col("estimated_revenue"))
    own = (mart.filter(F.col("store_id").isNotNull() & (F.col("estimated_revenue") > 0))
           .groupBy("store_id", band.alias("revenue_band"))
           .agg(F.count(F.lit(1)).alias("campaigns"), F.avg("discount").alias("avg_discount"),
                (F.count_if(F.col("personalization_used")) / F.count(F.lit(1))).alias("personalized_share")))
    peers = own.groupBy("revenue_band").agg(
        F.count(F.lit(1)).alias("peers"), F.avg("campaigns").alias("peer_campaigns"),
        F.avg("avg_discount").alias("peer_discount"), F.avg("personalized_share").alias("peer_personalized_share"))

    block = F.floor(F.log2("campaigns")).cast("int")
    sizes = own.groupBy("revenue_band", "campaigns").agg(F.count(F.lit(1)).alias("_n")).withColumn("_block", block)
    above = (Window.partitionBy("revenue_band", "_block").orderBy(F.desc("campaigns"))
             .rowsBetween(Window.unboundedPreceding, -1))
    blocks = sizes.groupBy("revenue_band", "_block").agg(F.sum("_n").alias("_n"))
    higher = (blocks.alias("b").join(blocks.alias("h"), (F.col("b.revenue_band") == F.col("h.revenue_band"))
                                     & (F.col("h._block") > F.col("b._block")))
              .groupBy("b.revenue_band", "b._block").agg(F.sum("h._n").alias("_higher")))
    ranks = (sizes.withColumn("_above", F.sum("_n").over(above)).join(higher, ["revenue_band", "_block"], "left")
             .select("revenue_band", "campaigns",
                     (1 + F.coalesce("_above", F.lit(0)) + F.coalesce("_higher", F.lit(0))).alias("volume_rank")))
    return (own.join(ranks, ["revenue_band", "campaigns"])
            .join(F.broadcast(peers), "revenue_band")  # one row per band
            .select("store_id", "revenue_band", "campaigns", "avg_discount", "personalized_share", "peers",
                    "peer_campaigns", "peer_discount", "peer_personalized_share", "volume_rank"))


def retail_brand_census(decoded: DataFrame, as_of, days: int = 30, own_terms=()) -> DataFrame:
    """Genuine retail brands among recent mail, with their messages and the mailboxes reached.

    ``decoded`` holds decoded messages; days are counted from midnight.  Replayed
    rows of one message count once.
    """
    first_day = F.date_trunc("day", classify.since(as_of, days))
    genuine = classify.retail_gate(F.col("from_header"), F.col("subject"), F.col("text_content"), F.col("html_content"), own_terms)
    return (decoded.filter((F.col("date_received") >= first_day) & F.col("sender_domain").isNotNull() & genuine)
            .select("mailbox_email", "folder", "seq", "sender_domain").distinct()
            .groupBy("sender_domain")
            .agg(F.count(F.lit(1)).alias("emails"), F.countDistinct("mailbox_email").alias("mailboxes"))
            .select("sender_domain", display_brand(F.col("sender_domain")).alias("brand_name"), "emails", "mailboxes"))
