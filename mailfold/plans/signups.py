"""Jobs about newsletter signups: registration, matching to senders, receipts and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import brands, campaigns, signups
from ..sources import sinks
from ..sources.tables import Tables

AS_OF = "2024-07-01 00:00:00"


def register_signups(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Valid spreadsheet rows as tracked signup records."""
    rows = signups.register_signups(Tables(spark, base).signup_list, as_of)
    return rows.filter(rows["rejection"].isNull()).select(*signups.SIGNUP_COLUMNS)


def append_signups(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """The tracked signups after adding the spreadsheet, each new signup once."""
    t = Tables(spark, base)
    rows = signups.register_signups(t.signup_list, as_of)
    return signups.append_signups(t.signups, rows.filter("rejection is null").drop("rejection"))


def write_signups(signup_list: DataFrame, target: str, as_of=AS_OF) -> None:
    """Add a spreadsheet to the signups table at ``target/signups``; rejected rows go to ``target/rejected``.

    The table must exist as a snapshot.  Adding the same spreadsheet again adds no row.
    """
    spark = signup_list.sparkSession
    rows = sinks.written(signups.register_signups(signup_list, as_of), "signup-list")
    merged = signups.append_signups(sinks.read_current(spark, f"{target}/signups"),
                                    rows.filter("rejection is null").drop("rejection"))
    sinks.write_snapshot(merged, f"{target}/signups")
    sinks.write_snapshot(rows.filter("rejection is not null"), f"{target}/rejected")


def signup_mail_series(spark: SparkSession, base: str) -> DataFrame:
    """For each tracked signup, the mail its brand sent to the address from then on, in order."""
    t = Tables(spark, base)
    chosen = campaigns.latest_analyses(t.analyses)
    flow = campaigns.json_string(campaigns.parse_stored_json(chosen["gpt_analysis"]), "$.flow_vs_campaign")
    return signups.signup_mail_series(t.signups, t.emails, chosen.select("email_id", flow.alias("flow_vs_campaign")))


def rejected_signups(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Spreadsheet rows that failed validation, with the reason."""
    rows = signups.register_signups(Tables(spark, base).signup_list, as_of)
    return rows.filter(rows["rejection"].isNotNull())


def normalize_brand_names(spark: SparkSession, base: str) -> DataFrame:
    """Brand names normalised for matching."""
    return signups.normalize_brand_names(Tables(spark, base).signup_list)


def normalize_domains(spark: SparkSession, base: str) -> DataFrame:
    """Domains normalised into keys and URLs."""
    return signups.normalize_domains(Tables(spark, base).signup_list)


def compare_signups(spark: SparkSession, base: str) -> DataFrame:
    """The signup spreadsheet against annotated brands."""
    t = Tables(spark, base)
    return signups.compare_signups(t.signup_list, t.legacy_analyses)


def comparison_summary(spark: SparkSession, base: str) -> DataFrame:
    """Counts and conversion of the signup-list comparison."""
    t = Tables(spark, base)
    return signups.comparison_summary(signups.compare_signups(t.signup_list, t.legacy_analyses),
                                      brands.brand_profile(t.legacy_analyses))


def gap_analysis(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Signups against the brands actually sending mail."""
    t = Tables(spark, base)
    return signups.gap_analysis(t.signups, t.legacy_analyses, as_of)


def gap_summary(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Category counts, conversion and advice from the gap analysis."""
    return signups.gap_summary(gap_analysis(spark, base, as_of))


def refresh_signup_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Signup receipt counters recomputed from the emails table."""
    t = Tables(spark, base)
    rows = signups.refresh_signup_receipts(t.signups, t.emails, t.legacy_analyses)
    return rows.select("signup_id", "brand_domain", "total_emails_received", "first_email_received",
                       "last_email_received", "signup_status")


def write_signup_receipts(spark: SparkSession, base: str, target: str) -> str:
    """Write the refreshed signups as the next snapshot of ``target``."""
    t = Tables(spark, base)
    return sinks.write_snapshot(signups.refresh_signup_receipts(t.signups, t.emails, t.legacy_analyses), target)


def match_domains_tiered(spark: SparkSession, base: str) -> DataFrame:
    """Each email's sender domain against the signup domain list, best tier first."""
    t = Tables(spark, base)
    return signups.match_domains_tiered(t.emails, t.signup_list)


def domain_match_rates(spark: SparkSession, base: str) -> DataFrame:
    """Exact, potential and unmatched rates of tiered matching."""
    return signups.domain_match_rates(match_domains_tiered(spark, base))


def verify_signup_mail(spark: SparkSession, base: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Whether signups that the bots reported as successful really brought mail."""
    t = Tables(spark, base)
    return signups.verify_signup_mail(t.attempts, t.emails, as_of, days)
