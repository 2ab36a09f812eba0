"""Jobs over signup-bot logs, the attempts table, stored store pages and engagement state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, attempts, classify, links, mailbox, pages
from ..session import fresh_dir
from ..sources import attempt_logs, sinks
from ..sources.tables import Tables

AS_OF = "2024-07-01 00:00:00"


def _parsed(spark: SparkSession, base: str) -> DataFrame:
    return attempt_logs.parse_attempt_logs(Tables(spark, base).attempt_logs)


def parsed_log_rows(spark: SparkSession, base: str) -> DataFrame:
    """Log lines parsed and reduced to the first line per (domain, outcome)."""
    first = attempt_logs.first_per_domain_outcome(_parsed(spark, base))
    return first.select(*attempt_logs.ATTEMPT_COLUMNS, "source_file")


def load_attempt_logs(spark: SparkSession, base: str) -> DataFrame:
    """The attempts table after an insert-only merge of the parsed bot logs."""
    t = Tables(spark, base)
    incoming = parsed_log_rows(spark, base)
    merged = attempts.merge_attempts(t.attempts.select(*attempt_logs.ATTEMPT_COLUMNS),
                                     incoming.select(*attempt_logs.ATTEMPT_COLUMNS))
    return merged


def write_attempts(spark: SparkSession, logs: DataFrame, current: DataFrame, target: str) -> None:
    """Merge bot logs into the attempts table and account for every line.

    The lines are parsed once.  ``target/attempts`` gets the merged table as a new
    snapshot, partitioned by ``signup_day``; ``target/quarantine`` the lines that
    can't be loaded, and ``target/ledger`` what became of the lines of each file.
    """
    lines = sinks.written(attempt_logs.classify_lines(logs), "log-lines")
    incoming = attempt_logs.first_per_domain_outcome(attempt_logs.usable_lines(lines))
    merged = attempts.merge_attempts(current, incoming.select(*attempt_logs.ATTEMPT_COLUMNS, "source_file"))
    by_day = merged.withColumn("signup_day", F.to_date("signup_timestamp")).hint("rebalance", "signup_day")
    sinks.write_snapshot(by_day, f"{target}/attempts", ["signup_day"])
    sinks.write_snapshot(attempt_logs.quarantined(lines), f"{target}/quarantine")
    sinks.write_snapshot(attempts.load_ledger(lines, current), f"{target}/ledger")


def attempts_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The attempts table after merging the bot logs, as its day-partitioned snapshot holds it."""
    t, target = Tables(spark, base), fresh_dir(spark, "attempts")
    write_attempts(spark, t.attempt_logs, t.attempts, target)
    rows = sinks.read_current(spark, f"{target}/attempts")
    return rows.select(*t.attempts.columns, "source_file", F.col("signup_day").cast("date"))


def attempt_load_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Per log file, the lines that a load quarantines, skips as repeated or known, and inserts."""
    t = Tables(spark, base)
    return attempts.load_ledger(attempt_logs.classify_lines(t.attempt_logs), t.attempts)


def quarantined_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Log lines that could not be loaded, with file, line number and the problem."""
    return attempt_logs.unparsable_lines(Tables(spark, base).attempt_logs)


def compare_tables(spark: SparkSession, base: str) -> DataFrame:
    """Audit of the attempts table against the parsed logs before merging."""
    return attempts.compare_tables(Tables(spark, base).attempts, parsed_log_rows(spark, base))


def classify_errors(spark: SparkSession, base: str) -> DataFrame:
    return attempts.classify_errors(_parsed(spark, base))


def failure_reasons(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return attempts.failure_reasons(_parsed(spark, base), k)


def triage_failures(spark: SparkSession, base: str) -> DataFrame:
    return attempts.triage_failures(_parsed(spark, base))


def run_progress(spark: SparkSession, base: str, as_of=AS_OF, total: int | None = None) -> DataFrame:
    return attempts.run_progress(_parsed(spark, base), as_of, total)


def attempt_throughput(spark: SparkSession, base: str, window: str = "1 hour") -> DataFrame:
    """Attempts, successes and failures of the bot logs per hour: the run's throughput history."""
    return attempts.attempt_throughput(_parsed(spark, base), window)


def attempt_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Activity sessions of the bot logs in one batch pass (the session stream's result)."""
    from ..streaming import progress
    return progress.sessionize(_parsed(spark, base))


def page_signals(spark: SparkSession, base: str) -> DataFrame:
    return pages.page_signals(Tables(spark, base).signup_pages).drop("fetched_at")


def page_form_inputs(spark: SparkSession, base: str) -> DataFrame:
    return pages.page_form_inputs(Tables(spark, base).signup_pages)


def failure_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return attempts.failure_report(_parsed(spark, base), pages.page_signals(t.signup_pages))


def unprocessed_domains(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return attempts.unprocessed_domains(t.signup_list, t.attempt_logs)


def domain_overlap(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return attempts.domain_overlap(t.attempts, t.signup_list)


def daily_signup_summary(spark: SparkSession, base: str) -> DataFrame:
    return attempts.daily_signup_summary(Tables(spark, base).attempts)


def industry_performance(spark: SparkSession, base: str) -> DataFrame:
    return attempts.industry_performance(Tables(spark, base).attempts)


def failure_analysis(spark: SparkSession, base: str) -> DataFrame:
    return attempts.failure_analysis(Tables(spark, base).attempts)


def recent_failures(spark: SparkSession, base: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    return attempts.recent_failures(Tables(spark, base).attempts, as_of, days)


def domain_tracking(spark: SparkSession, base: str) -> DataFrame:
    return attempts.domain_tracking(Tables(spark, base).attempts)


def activity_due(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Sender domains due for engagement and confirmation emails still open."""
    t = Tables(spark, base)
    emails = t.emails
    return activity.activity_due(emails, t.activity_state, classify.confirmation_emails(emails, as_of), as_of)


def activity_summary(spark: SparkSession, base: str) -> DataFrame:
    return activity.activity_summary(Tables(spark, base).activity_state)


def planned_activity(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """This run's engagement actions, derived from the mail: the first content link of each due
    domain's newest marketing email, and the confirm link of each open confirmation.

    One action per due domain and per open confirmation: an email exported more than once is
    read from its newest export.  Only the few chosen emails are narrowed to that export, so no
    other mail bodies move through a shuffle.
    """
    t = Tables(spark, base)
    emails = t.emails
    due = activity.activity_due(emails, t.activity_state, classify.confirmation_emails(emails, as_of), as_of)
    due = due.filter("due")
    newest = mailbox.latest_email_per_domain(emails, as_of).select("sender_domain", F.col("email_id").alias("_latest"))
    chosen = (due.filter(F.col("kind") == "engagement").select("sender_domain").distinct()
              .join(newest, "sender_domain"))
    bodies = mailbox.latest_rows(emails.join(chosen.select(F.col("_latest").alias("email_id")), "email_id", "left_semi")
                                 .select("email_id", "processed_at", "sender_domain", "subject", "text_content",
                                         "html_content"))
    first_links = links.content_links(bodies).filter(F.col("rank") == 0).select(F.col("email_id").alias("_latest"), "url")
    engagement = (chosen.join(first_links, "_latest")
                  .select(F.col("sender_domain").alias("brand_domain"), F.lit("engagement").alias("engagement_type"),
                          F.lit(as_of).cast("timestamp").alias("activity_at"), "url",
                          F.col("_latest").alias("email_id")))
    open_ones = due.filter(F.col("kind") == "confirmation").select("sender_domain", "email_id").distinct()
    messages = mailbox.latest_rows(emails.join(open_ones.select("email_id"), "email_id", "left_semi")
                                   .select("email_id", "processed_at", "sender_domain", "subject", "text_content",
                                           "html_content"))
    confirm_links = links.confirmation_links(messages, as_of).select("email_id", F.col("link").alias("url"))
    confirmation = (open_ones.join(confirm_links, "email_id").filter(F.col("url").isNotNull())
                    .select(F.col("sender_domain").alias("brand_domain"),
                            F.lit("confirmation").alias("engagement_type"),
                            F.lit(as_of).cast("timestamp").alias("activity_at"), "url", "email_id"))
    return engagement.unionByName(confirmation)


def apply_activity(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Engagement state after folding in this run's planned actions."""
    return activity.apply_activity(Tables(spark, base).activity_state, planned_activity(spark, base, as_of))
