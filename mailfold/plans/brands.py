"""Jobs about sending brands and mailboxes: names, rollups, census, volume, health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import assets, brands, mailbox
from ..sources.tables import Tables

AS_OF = "2024-07-01 00:00:00"


def derive_brand_names(spark: SparkSession, base: str) -> DataFrame:
    """Display brand name of each sender domain."""
    return brands.derive_brand_names(Tables(spark, base).emails)


def resolve_brands(spark: SparkSession, base: str) -> DataFrame:
    """Best brand name of each annotated message."""
    return brands.resolve_brands(Tables(spark, base).legacy_analyses)


def brand_rollup(spark: SparkSession, base: str, examples: int = 3, example_chars: int = 60) -> DataFrame:
    """Mail rolled up per sending domain."""
    return brands.brand_rollup(Tables(spark, base).emails, examples, example_chars)


def brand_volume_distribution(spark: SparkSession, base: str) -> DataFrame:
    """How mail volume spreads across brands."""
    return brands.brand_volume_distribution(Tables(spark, base).emails)


def brand_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of each annotated brand and domain."""
    return brands.brand_profile(Tables(spark, base).legacy_analyses)


def sender_census(spark: SparkSession, base: str) -> DataFrame:
    """Census of all mail by sender domain."""
    return brands.sender_census(Tables(spark, base).emails)


def ingest_health(spark: SparkSession, base: str, expected: int | None = None) -> DataFrame:
    """Health of the exported email table."""
    return mailbox.ingest_health(Tables(spark, base).emails, expected)


def top_sender_domains(spark: SparkSession, base: str, k: int = 20, column: str = "sender_domain") -> DataFrame:
    """The most frequent sender domains (or mailboxes)."""
    return mailbox.top_counts(Tables(spark, base).emails, column, k)


def first_seen_messages(spark: SparkSession, base: str) -> DataFrame:
    """One copy of each message seen in several mailboxes."""
    return mailbox.first_seen(Tables(spark, base).emails)


def mailbox_volume(spark: SparkSession, base: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Per-mailbox recent volume, subject mix and senders."""
    return mailbox.mailbox_volume(Tables(spark, base).emails, as_of, days)


def recent_per_mailbox(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    """The last n stored messages of every mailbox folder."""
    return mailbox.recent_per_mailbox(Tables(spark, base).raw_messages, n)


def select_folders(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Up to five folders to read per mailbox."""
    return mailbox.select_folders(Tables(spark, base).raw_messages, n)


def approx_daily_senders(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct senders and domains per day and mailbox."""
    return mailbox.approx_daily_senders(Tables(spark, base).emails)


def watchlist_hits(spark: SparkSession, base: str, watchlist=None) -> DataFrame:
    """Messages per watched domain; by default the 20 busiest sender domains."""
    emails = Tables(spark, base).emails
    if watchlist is None:
        entries = mailbox.top_counts(emails, "sender_domain", 20).select(F.col("value").alias("domain"))
    else:
        entries = spark.createDataFrame([(d,) for d in watchlist], "domain string")
    return mailbox.watchlist_hits(emails, entries)


def latest_email_per_domain(spark: SparkSession, base: str, as_of=AS_OF, days: int = 30,
                            limit: int | None = None) -> DataFrame:
    """Newest recent marketing message per sender domain."""
    return mailbox.latest_email_per_domain(Tables(spark, base).emails, as_of, days, limit)


def pending_analysis(spark: SparkSession, base: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Recent emails still waiting for an annotation."""
    t = Tables(spark, base)
    return mailbox.pending_analysis(t.emails, t.analyses, as_of, days)


def asset_keys(spark: SparkSession, base: str, prefix: str = "screenshots") -> DataFrame:
    """Storage key of each email's screenshot."""
    return assets.asset_keys(Tables(spark, base).emails, prefix)


def asset_stats(spark: SparkSession, base: str, prefix: str = "screenshots/") -> DataFrame:
    """Count and size of stored screenshots under a prefix."""
    return assets.asset_stats(Tables(spark, base).assets, prefix)


def expired_assets(spark: SparkSession, base: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    """Screenshots past the retention period."""
    return assets.expired_assets(Tables(spark, base).assets, as_of, days)


def sender_domain_history(spark: SparkSession, base: str) -> DataFrame:
    """Weekly mail of every sender domain with its first and last mail, for spotting new and lapsed senders."""
    return mailbox.sender_domain_history(Tables(spark, base).emails)


def campaign_sends(spark: SparkSession, base: str, gap_hours: int = 24) -> DataFrame:
    """Each brand's actual sends, to count campaigns instead of messages."""
    return mailbox.campaign_sends(Tables(spark, base).emails, gap_hours)
