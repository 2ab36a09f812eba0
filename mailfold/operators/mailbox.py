"""Mailbox-level views of stored mail: health, volume, recency, folders, dedup, engagement picks."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import rules
from ..functions.ranking import bounded_row_number
from ..functions.text import lower_text, or_empty, strip
from . import classify


def ingest_health(emails: DataFrame, expected: int | None = None) -> DataFrame:
    """Rows, mailboxes, domains, processing span, rows per minute and share of an expected total."""
    stats = emails.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("mailbox_email").alias("mailboxes"),
        F.countDistinct("sender_domain").alias("domains"),
        F.min("processed_at").alias("first_processed"),
        F.max("processed_at").alias("last_processed"),
    )
    minutes = (F.unix_micros("last_processed") - F.unix_micros("first_processed")) / F.lit(60e6)
    per_minute = F.when(minutes > 0, F.col("rows") / minutes).otherwise(F.lit(0.0))
    share = (F.col("rows") * 100.0 / F.lit(float(expected))) if expected else F.lit(None).cast("double")
    return stats.select("rows", "mailboxes", "domains", "first_processed", "last_processed",
                        per_minute.alias("per_minute"), share.alias("pct_expected"))


def top_counts(df: DataFrame, column: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-null values of ``column``, ties by value; rank from 1."""
    counts = (df.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("messages")))
    order = [F.col("messages").desc(), F.col("value").asc()]
    return bounded_row_number(counts.orderBy(*order).limit(k), order)


def first_seen(emails: DataFrame) -> DataFrame:
    """One copy of each message seen in several mailboxes: the first by time, mailbox and id."""
    order = F.struct("processed_at", "mailbox_email", "email_id")
    return (emails.groupBy("sender_email", "subject", "date_sent")
            .agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select("sender_email", "subject", "date_sent", "_first.email_id", "_first.mailbox_email",
                    "_first.processed_at", "copies"))


def mailbox_volume(emails: DataFrame, as_of, days: int = 7, roster_size: int | None = None,
                   last_n: int = 20) -> DataFrame:
    """Per mailbox: recent volume, subject mix of its last 20 messages, distinct senders,
    and a projection of the mean recent volume to the whole roster."""
    recent_since = classify.since(as_of, days)
    totals = (emails.groupBy("mailbox_email")
              .agg(F.count_if(F.col("processed_at") >= recent_since).alias("recent"),
                   F.countDistinct("sender_email").alias("senders")))
    latest = (emails.select("mailbox_email", "processed_at", "email_id",
                            classify.subject_type(F.col("subject"), F.col("sender_email")).alias("t"))
              .withColumn("_n", F.row_number().over(Window.partitionBy("mailbox_email")
                                                    .orderBy(F.col("processed_at").desc(),
                                                             F.col("email_id").desc())))
              .filter(F.col("_n") <= last_n))
    mix = latest.groupBy("mailbox_email").agg(*[
        F.count_if(F.col("t") == name).alias(name)
        for name in ("welcome", "newsletter", "confirmation", "promotional", "other")])
    every = Window.partitionBy(F.lit(1))
    roster = F.lit(float(roster_size)) if roster_size else F.count(F.lit(1)).over(every).cast("double")
    return (totals.join(mix, "mailbox_email", "left")
            .withColumn("projected_total", F.avg("recent").over(every) * roster)
            .select("mailbox_email", "recent", "welcome", "newsletter", "confirmation", "promotional",
                    "other", "senders", "projected_total"))


def recent_per_mailbox(raw: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` highest sequence numbers of every mailbox folder; replays count once."""
    keys = raw.select("mailbox_email", "folder", "seq").distinct()
    ranked = keys.withColumn("recency", F.row_number().over(
        Window.partitionBy("mailbox_email", "folder").orderBy(F.col("seq").desc())))
    return ranked.filter(F.col("recency") <= n)


def select_folders(raw: DataFrame, n: int = 5, first: Sequence[str] = rules.FOLDER_FIRST,
                   skip: Sequence[str] = rules.FOLDER_SKIP) -> DataFrame:
    """Up to ``n`` folders per mailbox: preferred folders in list order, then others by name.

    Names are compared whole and ignoring case, so ``[Gmail]/Spam`` is not ``spam``.
    """
    folders = raw.groupBy("mailbox_email", "folder").agg(F.count(F.lit(1)).alias("messages"))
    name = F.lower(F.col("folder"))
    preferred = F.array_position(F.array(*[F.lit(f) for f in first]), name)
    eligible = folders.filter((preferred > 0) | ~name.isin(*skip))
    order = Window.partitionBy("mailbox_email").orderBy(
        F.when(preferred > 0, 0).otherwise(1), preferred, F.col("folder"))
    return (eligible.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= n)
            .select("mailbox_email", "folder", "rank", "messages"))


def approx_daily_senders(emails: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct senders and domains per day and mailbox.

    HyperLogLog sketches (``hll_sketch_agg``) are mergeable partial
    aggregates: each task ships one small sketch per group, whatever the
    volume.  At ``lg_config_k`` 14 the relative error is about 0.8%, and
    small groups stay in the sketch's exact list mode.
    """
    return (emails.groupBy(F.to_date("processed_at").alias("day"), "mailbox_email")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.lower("sender_email"), lg_config_k)).alias("senders"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("sender_domain", lg_config_k)).alias("domains")))


def watchlist_hits(emails: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Messages per watched domain found anywhere in the sender address; zeros included.

    ``watchlist`` has one ``domain`` column and is small by contract (a
    top-k or a hand-made list).  Senders are counted first, so the substring
    join pairs distinct addresses with the list, not every message.
    """
    senders = (emails.select(F.lower("sender_email").alias("sender"))
               .filter(F.col("sender").isNotNull())
               .groupBy("sender").agg(F.count(F.lit(1)).alias("n")))
    entries = watchlist.select("domain").distinct()
    hits = (senders.join(F.broadcast(entries), F.instr(F.col("sender"), F.col("domain")) > 0)
            .groupBy("domain").agg(F.sum("n").alias("hits")))
    return (entries.join(hits, "domain", "left")
            .select("domain", F.coalesce("hits", F.lit(0)).cast("long").alias("hits")))


def latest_email_per_domain(emails: DataFrame, as_of, days: int = 30, limit: int | None = None) -> DataFrame:
    """Newest recent marketing message per sender domain (NULL domains group together)."""
    ls = F.lower(F.col("subject"))
    rows = (emails.filter(F.col("processed_at") >= classify.since(as_of, days))
            .filter(F.length("html_content") > 100)
            .filter(F.col("subject").isNotNull()
                    & ~ls.like("%unsubscribe%") & ~ls.like("%confirm%subscription%")
                    & ~ls.like("%verify%email%")))
    latest = (rows.groupBy("sender_domain")
              .agg(F.max_by(F.struct("email_id", "subject", "processed_at"),
                            F.struct("processed_at", "email_id")).alias("_m"))
              .select("sender_domain", "_m.email_id", "_m.subject", "_m.processed_at"))
    if limit is not None:
        latest = latest.orderBy(F.col("processed_at").desc(), F.col("email_id").desc()).limit(limit)
    return latest


def latest_rows(emails: DataFrame, key: str = "email_id", order: str = "processed_at") -> DataFrame:
    """The newest row per key (re-exports share an id), as a partial aggregate.

    Rows of the same time are told apart by their values, so reruns pick the same one.
    """
    fields = [c for c in emails.columns if c != key]
    return (emails.groupBy(key).agg(F.max(F.struct(F.col(order).alias("_order"), *fields)).alias("_r"))
            .select(key, *[F.col(f"_r.{c}") for c in fields]))


def pending_analysis(emails: DataFrame, analyses: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Recent emails with no annotation of any status: the annotator's work queue.

    The cut-off is the start of the day ``days`` before ``as_of``.  Only
    the id, domain, subject and time travel through the shuffle.
    """
    start = F.to_date(F.lit(as_of).cast("timestamp")) - F.expr(f"INTERVAL {int(days)} DAYS")
    latest = latest_rows(emails.filter(F.col("email_id").isNotNull())
                         .select("email_id", "sender_domain", "subject", "processed_at"))
    done = analyses.select("email_id").filter(F.col("email_id").isNotNull()).distinct()
    return (latest.filter(F.col("processed_at") >= start.cast("timestamp"))
            .join(done, "email_id", "left_anti")
            .select("email_id", "sender_domain", "subject", "processed_at"))


def sender_domain_history(emails: DataFrame) -> DataFrame:
    """Per sender domain and week (Monday, UTC): messages, mailboxes reached, the domain's first
    and last mail, and whether the week is its first (``new``), its latest (``latest``) or neither.

    The mail time is the received time, else the export time when the Date
    header could not be read.  Weekly counts are partial aggregates and the
    per-domain span has one row per domain, so a domain holding a large
    share of the mail never lands in a single task whole.
    """
    at = F.coalesce("date_received", "processed_at")
    rows = (emails.select("sender_domain", "mailbox_email", at.alias("_t"))
            .filter(F.col("sender_domain").isNotNull() & F.col("_t").isNotNull()))
    week = lambda c: F.date_trunc("week", c).cast("date")
    weekly = (rows.groupBy("sender_domain", week(F.col("_t")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("mailbox_email").alias("mailboxes")))
    span = rows.groupBy("sender_domain").agg(F.min("_t").alias("first_mail"), F.max("_t").alias("last_mail"))
    status = (F.when(F.col("week_start") == week(F.col("first_mail")), "new")
              .when(F.col("week_start") == week(F.col("last_mail")), "latest").otherwise("active"))
    return (weekly.join(span, "sender_domain")
            .select("sender_domain", "week_start", "messages", "mailboxes", "first_mail", "last_mail",
                    status.alias("status")))


PLACES = {"inbox": ("inbox",), "promotions": ("promotions",), "spam": ("spam", "junk", "junk e-mail", "bulk", "bulk mail")}
UNPLACED = ("drafts", "sent", "trash", "deleted", "outbox", "archive")


def inbox_placement(decoded: DataFrame) -> DataFrame:
    """Per sender domain, how many messages lie in inbox, promotions, spam and other folders, and the share in spam.

    Replayed rows of one message count once; a message filed in two folders counts in each.
    """
    folder = F.lower(F.substring_index("folder", "/", -1))
    rows = (decoded.filter(F.col("sender_domain").isNotNull()).select("mailbox_email", "folder", "seq", "sender_domain").distinct()
            .withColumn("_folder", folder).filter(~F.col("_folder").isin(*UNPLACED)))
    counts = {place: F.count_if(F.col("_folder").isin(*names)) for place, names in PLACES.items()}
    every = F.count(F.lit(1))
    return rows.groupBy("sender_domain").agg(
        every.alias("messages"), F.countDistinct("mailbox_email").alias("mailboxes"), *(c.alias(p) for p, c in counts.items()),
        (every - sum(counts.values())).alias("other"), (counts["spam"] / every).alias("spam_share"))


def campaign_sends(emails: DataFrame, gap_hours: int = 24) -> DataFrame:
    """The sends behind the copies that reached many mailboxes, per sender domain and title.

    A send goes on as long as each copy comes at most ``gap_hours`` after the one
    before it.  Copies in one slot of that length always belong together, so
    sends are found from the first and last time of each slot: one row for each
    title and slot is ordered, however many copies a send has.
    """
    gap = gap_hours * 3_600_000_000
    at = F.unix_micros("date_received")
    copies = (emails.filter(F.col("sender_domain").isNotNull() & F.col("date_received").isNotNull())
              .select("sender_domain", F.lower(strip(or_empty("subject"))).alias("title"), "date_received", "email_id",
                      "mailbox_email", F.floor(at / F.lit(gap)).alias("_slot")))
    slots = (copies.groupBy("sender_domain", "title", "_slot")
             .agg(F.min("date_received").alias("_first"), F.max("date_received").alias("_last")))
    in_order = Window.partitionBy("sender_domain", "title").orderBy("_slot")
    waited = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    sends = (slots.withColumn("_start", F.when(F.coalesce(waited > gap, F.lit(True)), F.col("_first")))
             .select("sender_domain", "title", "_slot", F.last("_start", ignorenulls=True).over(in_order).alias("started")))
    return (copies.join(sends, ["sender_domain", "title", "_slot"])
            .groupBy("sender_domain", "title", "started")
            .agg(F.max("date_received").alias("ended"), F.countDistinct("email_id").alias("messages"),
                 F.countDistinct("mailbox_email").alias("mailboxes")))
