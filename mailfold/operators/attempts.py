"""Signup attempts: loading bot logs, and the daily, industry and failure reports.

Every report is a grouped aggregate, planned by Spark as partial aggregation
in each task followed by one shuffle on the grouping key, so a domain that
holds a large share of all attempts is pre-aggregated before it moves.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.domains import domain_compare, domain_key
from ..functions.ranking import bounded_row_number
from ..functions.text import blank_to_null, strip
from ..sources.attempt_logs import first_per_domain_outcome, usable_lines
from .brands import one_row_join
from .classify import since


# --- merging logs into the attempts table ------------------------------------

def merge_attempts(attempts: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert-only merge on (domain, signup_timestamp): every row of ``attempts``, then each
    incoming row whose key is not yet present, missing columns as NULL."""
    keys = attempts.select("domain", "signup_timestamp").distinct()
    fresh = incoming.join(keys, ["domain", "signup_timestamp"], "left_anti")
    return attempts.unionByName(fresh, allowMissingColumns=True)


def load_ledger(classified: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per source file, what becomes of its lines in a load: quarantined, repeated, known or inserted.

    ``classified`` holds every line (``classify_lines``).  The surviving line of
    a domain and outcome may lie in another file, so survivors are found over
    all files and counted where they come from.
    """
    lines = classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count("problem").alias("quarantined"))
    keys = attempts.select("domain", "signup_timestamp").distinct().withColumn("_known", F.lit(True))
    survivors = (first_per_domain_outcome(usable_lines(classified).select(
        "domain", "success", "signup_timestamp", "source_file", "line_no"))
        .join(keys, ["domain", "signup_timestamp"], "left")
        .groupBy("source_file").agg(F.count("_known").alias("known"), F.count(F.lit(1)).alias("_surviving")))
    none = F.lit(0).cast("long")
    known, surviving = F.coalesce("known", none), F.coalesce("_surviving", none)
    return lines.join(survivors, "source_file", "left").select(
        "source_file", "lines", "quarantined", (F.col("lines") - F.col("quarantined") - surviving).alias("repeated"),
        known.alias("known"), (surviving - known).alias("inserted"))


def compare_tables(attempts: DataFrame, logs: DataFrame) -> DataFrame:
    """Rows, sorted column names and key collisions of both sides, before a merge."""
    left = attempts.agg(F.count(F.lit(1)).alias("rows")).withColumn("side", F.lit("attempts")) \
        .withColumn("columns", F.lit(",".join(sorted(attempts.columns))))
    right = logs.agg(F.count(F.lit(1)).alias("rows")).withColumn("side", F.lit("logs")) \
        .withColumn("columns", F.lit(",".join(sorted(logs.columns))))
    keys = attempts.select("domain", "signup_timestamp").distinct()
    collisions = (logs.join(keys, ["domain", "signup_timestamp"], "left_semi")
                  .agg(F.count(F.lit(1)).alias("collisions")))
    sides = left.unionByName(right)
    return one_row_join(sides, collisions).select("side", "rows", "columns", "collisions")


# --- reports over log lines ----------------------------------------------------

def error_type(error: Column) -> Column:
    """Reason type of an error text (case-sensitive, first hit)."""
    e = F.coalesce(error, F.lit(""))
    return (F.when((F.instr(e, "timeout") > 0) | (F.instr(e, "Timeout") > 0), "navigation_timeout")
            .when(F.instr(e, "net::ERR_") > 0, "network_error")
            .when(F.instr(e, "Navigation failed") > 0, "navigation_error")
            .when(F.instr(e, "Session") > 0, "session_error")
            .otherwise("unknown_error"))


def error_family(error: Column, reason: Column) -> Column:
    e, r = F.coalesce(error, F.lit("")), F.coalesce(reason, F.lit(""))
    return (F.when((F.instr(e, "session") > 0) | (F.instr(e, "410 Gone") > 0), "session")
            .when((F.instr(r, "form") > 0) | (F.instr(r, "submission") > 0), "form")
            .otherwise("other"))


def failed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("success") == F.lit(False))


def classify_errors(parsed: DataFrame) -> DataFrame:
    """One row per failed line with its error type and family."""
    return failed_lines(parsed).select("source_file", "line_no", "domain",
                                       error_type(F.col("error")).alias("error_type"),
                                       error_family(F.col("error"), F.col("reason")).alias("family"))


def failure_reasons(parsed: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most common failure reasons (``unknown`` when missing) and their share."""
    failed = failed_lines(parsed).select(F.coalesce(blank_to_null("reason"), F.lit("unknown")).alias("reason"))
    counts = failed.groupBy("reason").agg(F.count(F.lit(1)).alias("failures"))
    total = failed.agg(F.count(F.lit(1)).alias("_all"))
    top = counts.orderBy(F.col("failures").desc(), F.col("reason")).limit(k)
    return (one_row_join(top, total)
            .select("reason", "failures", F.round(F.col("failures") * 100.0 / F.col("_all"), 1).alias("pct")))


def _latest_failure_key() -> Column:
    return F.struct("signup_timestamp", "source_file", "line_no")


def triage_failures(parsed: DataFrame, retryable: Sequence[str] = rules.RETRYABLE_REASONS) -> DataFrame:
    """Failed domains: failure count, whether any failure is worth retrying, latest reason."""
    return (failed_lines(parsed).groupBy("domain")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.bool_or(F.coalesce(F.col("reason").isin(*retryable), F.lit(False))).alias("retryable"),
                 F.max_by("reason", _latest_failure_key()).alias("last_reason")))


def run_progress(parsed: DataFrame, as_of, total: int | None = None) -> DataFrame:
    """Processed, succeeded, failed, success rate, rate per minute and minutes remaining."""
    now = F.lit(as_of).cast("timestamp")
    stats = parsed.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("success") == F.lit(True)).alias("succeeded"),
        F.count_if(F.col("success") == F.lit(False)).alias("failed"),
        F.countDistinct("domain").alias("domains"),
        F.min("signup_timestamp").alias("_first"))
    minutes = F.round((F.unix_micros(now) - F.unix_micros("_first")) / F.lit(60e6), 0)
    rate = F.col("processed") / F.greatest(F.coalesce(minutes, F.lit(0.0)), F.lit(1.0))
    goal = F.lit(total) if total is not None else F.col("domains")
    remaining = goal - F.col("domains")
    eta = F.when(remaining <= 0, F.lit(0)).otherwise(F.round(remaining / F.greatest(rate, F.lit(1.0)), 0))
    pct = F.coalesce(F.round(F.try_divide(F.col("succeeded") * 100.0, F.col("processed")), 1), F.lit(0.0))
    return stats.select("processed", "succeeded", "failed", pct.alias("success_pct"), "domains",
                        rate.alias("rate"), eta.cast("long").alias("eta_minutes"))


def attempt_throughput(parsed: DataFrame, window: str = "1 hour") -> DataFrame:
    """Throughput history of a signup run: attempts, successes and failures per tumbling window.

    Windows with no attempt are absent.  Counts are partial aggregates, so a
    burst inside one window costs one row per task in the shuffle.
    """
    ok = F.col("success") == F.lit(True)
    counts = (parsed.filter(F.col("signup_timestamp").isNotNull())
              .groupBy(F.window("signup_timestamp", window).alias("_w"))
              .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(ok).alias("successes"),
                   F.count_if(F.col("success") == F.lit(False)).alias("failures")))
    return counts.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                         "attempts", "successes", "failures",
                         F.round(F.col("successes") * 100.0 / F.col("attempts"), 1).alias("success_pct"))


def failure_report(parsed: DataFrame, signals: DataFrame) -> DataFrame:
    """Per failed domain: error type of its latest failure and what its latest stored page showed."""
    latest = (failed_lines(parsed).groupBy("domain")
              .agg(F.max_by(F.struct("error", "details"), _latest_failure_key()).alias("_l"))
              .select("domain", error_type(F.col("_l.error")).alias("error_type"),
                      F.col("_l.details").alias("last_step")))
    pages = (signals.groupBy("domain")
             .agg(F.max(F.struct("fetched_at", "forms", "email_inputs", "platforms", "has_captcha")).alias("_p"))
             .select("domain", "_p.forms", "_p.email_inputs", "_p.platforms", "_p.has_captcha"))
    return (latest.join(pages, "domain", "left")
            .select("domain", F.coalesce("error_type", F.lit("unknown")).alias("error_type"), "forms",
                    "email_inputs", "platforms", "has_captcha", "last_step"))


def unprocessed_domains(signup_list: DataFrame, logs: DataFrame) -> DataFrame:
    """Listed domains the bots have not processed, with coverage totals on every row."""
    from ..sources.attempt_logs import parse_line
    listed = (signup_list.select("domain").filter(F.col("domain").isNotNull() & (strip(F.col("domain")) != ""))
              .withColumn("_key", domain_key("domain")))
    v = parse_line(F.col("line"))
    done = (logs.select(domain_key(F.try_variant_get(v, "$.domain", "string")).alias("_key"))
            .filter(F.col("_key").isNotNull()).distinct())
    flagged = listed.join(done.withColumn("_done", F.lit(True)), "_key", "left")
    totals = flagged.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("_done").isNotNull()).alias("processed"))
    pending = flagged.filter(F.col("_done").isNull()).select("domain")
    return (one_row_join(pending, totals)
            .select("domain", "total", "processed",
                    F.coalesce(F.round(F.try_divide(F.col("processed") * 100.0, F.col("total")), 2),
                               F.lit(0.0)).alias("pct_processed")))


def domain_overlap(attempts: DataFrame, signup_list: DataFrame) -> DataFrame:
    """Attempted domains against the signup list: both, left_only or right_only, over whole tables."""
    left = attempts.select(F.lower("domain").alias("domain")).filter(F.col("domain").isNotNull()).distinct() \
        .withColumn("_l", F.lit(True))
    right = (signup_list.select(domain_compare("domain").alias("domain"))
             .filter(F.col("domain").isNotNull() & (F.col("domain") != "")).distinct()
             .withColumn("_r", F.lit(True)))
    both = left.join(right, "domain", "full_outer")
    side = (F.when(F.col("_l").isNotNull() & F.col("_r").isNotNull(), "both")
            .when(F.col("_l").isNotNull(), "left_only").otherwise("right_only"))
    return both.select("domain", side.alias("side"))


# --- reports over the attempts table ------------------------------------------

def daily_signup_summary(attempts: DataFrame) -> DataFrame:
    ok = F.col("success") == F.lit(True)
    return (attempts.groupBy(F.to_date("signup_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(ok).alias("successes"),
                 F.count_if(F.col("success") == F.lit(False)).alias("failures"),
                 F.countDistinct("domain").alias("domains"), F.countDistinct("email_used").alias("addresses"),
                 F.avg("processing_time_seconds").alias("avg_seconds"))
            .select("day", "attempts", "successes", "failures",
                    F.round(F.col("successes") * 100.0 / F.col("attempts"), 2).alias("success_pct"),
                    "domains", "addresses", "avg_seconds"))


def industry_performance(attempts: DataFrame, min_attempts: int = 5) -> DataFrame:
    ok = F.col("success") == F.lit(True)
    return (attempts.filter(F.col("industry").isNotNull() & (F.col("industry") != ""))
            .groupBy("industry")
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(ok).alias("successes"),
                 F.countDistinct("domain").alias("domains"), F.avg("processing_time_seconds").alias("avg_seconds"),
                 F.min("signup_timestamp").alias("first_attempt"), F.max("signup_timestamp").alias("last_attempt"))
            .filter(F.col("attempts") >= min_attempts)
            .select("industry", "attempts", "successes",
                    F.round(F.col("successes") * 100.0 / F.col("attempts"), 2).alias("success_pct"),
                    "domains", "avg_seconds", "first_attempt", "last_attempt")
            .orderBy(F.col("success_pct").desc(), F.col("attempts").desc()))


def failure_analysis(attempts: DataFrame, industries: int = 5) -> DataFrame:
    """Per error message: failures, domains, share of all failures, sample industries, time span."""
    failed = attempts.filter(F.col("success") == F.lit(False))
    total = failed.agg(F.count(F.lit(1)).alias("_all"))
    per_error = (failed.filter(F.col("error_message").isNotNull())
                 .groupBy("error_message")
                 .agg(F.count(F.lit(1)).alias("failures"), F.countDistinct("domain").alias("domains"),
                      F.array_sort(F.collect_set("industry")).alias("_ind"),
                      F.min("signup_timestamp").alias("first_failure"),
                      F.max("signup_timestamp").alias("last_failure")))
    return (one_row_join(per_error, total)
            .select("error_message", "failures", "domains",
                    F.round(F.col("failures") * 100.0 / F.col("_all"), 2).alias("pct"),
                    F.array_join(F.slice("_ind", 1, industries), ", ").alias("industries"),
                    "first_failure", "last_failure"))


def recent_failures(attempts: DataFrame, as_of, days: int = 7) -> DataFrame:
    return (attempts.filter((F.col("success") == F.lit(False)) & (F.col("signup_timestamp") >= since(as_of, days)))
            .groupBy("domain", "error_message").agg(F.count(F.lit(1)).alias("failures")))


def domain_tracking(attempts: DataFrame) -> DataFrame:
    """Per lower-cased domain: first and last attempt, counts, last success and last failure."""
    ok, ko = F.col("success") == F.lit(True), F.col("success") == F.lit(False)
    ts = F.col("signup_timestamp")
    return (attempts.groupBy(F.lower("domain").alias("domain"))
            .agg(F.min(ts).alias("first_attempt"), F.max(ts).alias("last_attempt"),
                 F.count(F.lit(1)).alias("attempts"), F.count_if(ok).alias("successes"),
                 F.count_if(ko).alias("failures"),
                 F.max(F.when(ok, ts)).alias("last_success"), F.max(F.when(ko, ts)).alias("last_failure")))


def top_attempted_domains(attempts: DataFrame, k: int = 20) -> DataFrame:
    counts = attempts.groupBy(F.lower("domain").alias("value")).agg(F.count(F.lit(1)).alias("messages"))
    order = [F.col("messages").desc(), F.col("value")]
    return bounded_row_number(counts.orderBy(*order).limit(k), order)

