"""The streaming jobs run once over a dataset folder, each in a fresh working folder.

Each job streams a stored table as its input with ``availableNow`` and
returns what the stream produced.  Batches are sized by bytes unless the
caller gives a number of files (see ``streaming.source``).  Checkpoints and outputs live under the
session's shared working folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_dir
from ..sources.tables import Tables, table_path
from ..streaming import ingest, progress, receipts, throughput


def stream_source(base: str, name: str) -> str:
    """A stream source path for one stored table (a pattern, so a single file works too)."""
    return table_path(base, name)[:-1] + "[t]"


def stream_ingest_messages(spark: SparkSession, base: str, files_per_batch: int | None = None) -> DataFrame:
    """Appended rows after streaming every raw message into a fresh target."""
    run = fresh_dir(spark, "ingest-stream")
    t = Tables(spark, base)
    query = ingest.start_ingest_stream(spark, stream_source(base, "raw_messages"), t.emails,
                                       f"{run}/emails", f"{run}/checkpoint", files_per_batch)
    query.awaitTermination()
    return ingest.appended_rows(spark, f"{run}/emails").select(
        "email_id", "mailbox_email", "sender_domain", "subject", "date_received")


def stream_signup_receipts(spark: SparkSession, base: str, files_per_batch: int | None = None) -> DataFrame:
    """Signup counters after streaming every email row."""
    run = fresh_dir(spark, "receipts-stream")
    t = Tables(spark, base)
    query = receipts.start_receipts_stream(spark, stream_source(base, "emails"), t.emails.schema, t.signups,
                                           t.legacy_analyses, f"{run}/receipts", f"{run}/checkpoint",
                                           files_per_batch)
    query.awaitTermination()
    return receipts.current_receipts(spark, t.signups, f"{run}/receipts").select(
        "signup_id", "total_emails_received", "last_email_received", "signup_status")


def stream_attempt_progress(spark: SparkSession, base: str, files_per_batch: int | None = None) -> DataFrame:
    """Activity sessions after streaming every bot log line."""
    run = fresh_dir(spark, "progress-stream")
    query = progress.start_progress_stream(spark, stream_source(base, "attempt_logs"), f"{run}/sessions",
                                           f"{run}/checkpoint", files_per_batch)
    query.awaitTermination()
    return progress.current_sessions(spark, f"{run}/sessions")


def stream_attempt_throughput(spark: SparkSession, base: str, files_per_batch: int | None = None) -> DataFrame:
    """Attempts per hour after streaming every bot log line."""
    run = fresh_dir(spark, "throughput-stream")
    query = throughput.start_throughput_stream(spark, stream_source(base, "attempt_logs"), f"{run}/hours",
                                               f"{run}/checkpoint", files_per_batch)
    query.awaitTermination()
    return throughput.hourly_throughput(spark, f"{run}/hours")
