"""Signup-bot JSON logs as attempt rows.

Each log line is one JSON object written by a signup bot; the outcome comes
from the file it was written to (``successful_...`` or ``failed_...``).
Lines are parsed once into a Variant with Spark's own JSON reader, so no
Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.domains import log_domain
from ..functions.text import blank_to_null


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "string")


def parse_line(line: Column) -> Column:
    """The line as a Variant when it is a complete JSON object, else NULL."""
    v = F.when(line.rlike(r"}\s*$"), F.try_parse_json(line))
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def outcome(source_file: Column) -> Column:
    """True for lines of a successful_ file, false for a failed_ file."""
    name = F.regexp_extract(source_file, r"([^/]*)$", 1)
    return F.when(name.startswith("successful_"), True).when(name.startswith("failed_"), False)


def classify_lines(logs: DataFrame) -> DataFrame:
    """Every log line with its fields as an attempt and, where it can't be loaded, the ``problem``.

    Timestamps are UTC, truncated to seconds; domains are lower-cased without
    scheme, ``www.`` or trailing ``/``; a failure's reason becomes
    ``error_message`` (else its error); ``batch`` or ``batchNumber`` becomes the
    text ``batch_id``.  ``reason`` keeps the text as written (an empty reason
    stays empty).
    """
    v = F.col("_v")
    success = outcome(F.col("source_file"))
    raw_reason = _field(v, "reason")
    error = blank_to_null(_field(v, "error"))
    rows = logs.select("source_file", "line_no", "line", parse_line(F.col("line")).alias("_v")).select(
        "source_file", "line_no", "line", v.isNull().alias("_unread"),
        log_domain(_field(v, "domain")).alias("domain"),
        success.alias("success"),
        _field(v, "email").alias("email_used"),
        F.date_trunc("second", F.try_to_timestamp(_field(v, "timestamp"))).alias("signup_timestamp"),
        F.when(~success, F.coalesce(blank_to_null(raw_reason), error)).otherwise(error).alias("error_message"),
        F.coalesce(_field(v, "batch"), _field(v, "batchNumber")).alias("batch_id"),
        raw_reason.alias("reason"), error.alias("error"),
        _field(v, "details").alias("details"),
        _field(v, "finalUrl").alias("final_url"),
        (F.try_variant_get(v, "$.processingTime", "double") / 1000.0).alias("processing_time_seconds"),
    )
    problem = (F.when(F.col("_unread"), "not a JSON object").when(F.col("signup_timestamp").isNull(), "bad timestamp")
               .when(F.col("domain").isNull(), "no domain"))
    return rows.withColumn("problem", problem).drop("_unread")


def usable_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("problem").isNull()).drop("problem", "line")


def parse_attempt_logs(logs: DataFrame) -> DataFrame:
    """Every usable log line as an attempt, before any deduplication (see ``classify_lines``)."""
    return usable_lines(classify_lines(logs))


def unparsable_lines(logs: DataFrame) -> DataFrame:
    """Lines kept aside: not a JSON object, or without a usable timestamp or domain."""
    return quarantined(classify_lines(logs))


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("problem").isNotNull()).select("source_file", "line_no", "line", "problem")


def first_per_domain_outcome(parsed: DataFrame) -> DataFrame:
    """The first line per (domain, outcome) by time, then file and line number.

    ``min`` over a struct is a partial aggregate, so a domain retried
    thousands of times costs one row per task in the shuffle.
    """
    fields = [c for c in parsed.columns if c not in ("domain", "success", "signup_timestamp",
                                                     "source_file", "line_no")]
    first = F.min(F.struct("signup_timestamp", "source_file", "line_no", *fields))
    return (parsed.groupBy("domain", "success").agg(first.alias("_f"))
            .select("domain", "success", "_f.*"))


ATTEMPT_COLUMNS = ("domain", "success", "email_used", "signup_timestamp", "error_message", "batch_id")
