"""Jobs that classify exported mail and read links out of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import classify, links
from ..sources.tables import Tables

AS_OF = "2024-07-01 00:00:00"


def flag_noise(spark: SparkSession, base: str, own_terms=()) -> DataFrame:
    """Non-marketing mail flagged with the first matching reason."""
    return classify.flag_noise(Tables(spark, base).emails, own_terms)


def gate_marketing(spark: SparkSession, base: str, own_terms=()) -> DataFrame:
    """Which messages count as marketing under the ingest gate."""
    return classify.gate_marketing(Tables(spark, base).emails, own_terms)


def gate_legitimate_brands(spark: SparkSession, base: str) -> DataFrame:
    """Which messages look like genuine brand mail."""
    return classify.gate_legitimate_brands(Tables(spark, base).emails)


def score_marketing(spark: SparkSession, base: str) -> DataFrame:
    """Marketing likelihood score per message (standard profile)."""
    return classify.score_marketing(Tables(spark, base).emails)


def score_promotion(spark: SparkSession, base: str, own_terms=()) -> DataFrame:
    """Promotion and brand-footer scores per message."""
    return classify.score_promotion(Tables(spark, base).emails, own_terms)


def categorize_emails(spark: SparkSession, base: str) -> DataFrame:
    """Marketing, cold email or warm-up per message."""
    return classify.categorize_emails(Tables(spark, base).emails)


def classify_subjects(spark: SparkSession, base: str) -> DataFrame:
    """Subject type per message."""
    return classify.classify_subjects(Tables(spark, base).emails)


def promo_signals(spark: SparkSession, base: str) -> DataFrame:
    """Simple promotion flags and body sizes per message."""
    return classify.promo_signals(Tables(spark, base).emails)


def confirmation_emails(spark: SparkSession, base: str, as_of=AS_OF, days: int = 30,
                        limit: int | None = None) -> DataFrame:
    """Recent messages asking to confirm a subscription."""
    return classify.confirmation_emails(Tables(spark, base).emails, as_of, days, limit)


def category_shares(spark: SparkSession, base: str, dimension: str = "processing_status") -> DataFrame:
    """Count and share of messages per category, subject type or processing status."""
    emails = Tables(spark, base).emails
    if dimension == "category":
        labelled = classify.categorize_emails(emails)
    elif dimension == "subject_type":
        labelled = classify.classify_subjects(emails)
    elif dimension == "processing_status":
        labelled = emails.select("processing_status")
    else:
        raise ValueError(f"unknown dimension {dimension!r}")
    return classify.category_shares(labelled, dimension)


def extract_links(spark: SparkSession, base: str) -> DataFrame:
    """Every link of every message with anchor text, host and tracking flag."""
    return links.extract_links(Tables(spark, base).emails)


def email_link_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-message link counts, body sizes and preview."""
    return links.email_link_stats(Tables(spark, base).emails)


def content_links(spark: SparkSession, base: str) -> DataFrame:
    """Followable content links per message, sender-domain links first."""
    return links.content_links(Tables(spark, base).emails)


def classify_link_intent(spark: SparkSession, base: str) -> DataFrame:
    """Links of each message classified as confirmation, opt-out or engagement."""
    return links.classify_link_intent(Tables(spark, base).emails)


def confirmation_links(spark: SparkSession, base: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """The confirm link of each recent confirmation message."""
    return links.confirmation_links(Tables(spark, base).emails, as_of, days)


def compare_marketing_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Every message scored under all four marketing profiles, to see what a looser one lets in."""
    return classify.compare_marketing_profiles(Tables(spark, base).emails)
