"""Ingest raw messages as they arrive, appending each new marketing email exactly once.

Raw message files are read as a file stream.  Each micro-batch is decoded and
gated by the batch operators and written to partitions of its own with dynamic
partition overwrite: a batch replayed after a restart rewrites exactly its own
partitions.  Ids that are stored already are skipped, so every id lands once
however the input is split.

An id contains the Date header, so messages of equal id have the same day.
Stored ids are therefore kept by day, and a batch reads only the days that it
holds.  No watermark is applied to the Date header, which senders control and
which may be missing.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest
from ..sources import messages, sinks
from .source import file_stream

RAW_SCHEMA = "mailbox_email string, folder string, seq long, content binary"
APPENDED_SCHEMA = ("email_id string, processed_at timestamp, mailbox_email string, sender_email string, "
                   "sender_domain string, subject string, date_received timestamp, text_content string, "
                   "html_content string, has_unsubscribe boolean, processing_status string, batch_id long")


def store_known_ids(emails: DataFrame, target: str) -> None:
    """Write the ids of an existing emails table by day, once, as a stream's first known ones."""
    if sinks.current_version(emails.sparkSession, f"{target}/known") is None:
        ids = emails.select("email_id", ingest.received_day("date_received").alias("received_day")).distinct()
        sinks.write_snapshot(ids.repartition("received_day"), f"{target}/known", ["received_day"], version=0)


def ingest_batch(batch: DataFrame, batch_id: int, target: str, own_terms: Sequence[str] = ()) -> None:
    """Write the new marketing emails of one micro-batch to its partitions of ``target/emails``."""
    spark = batch.sparkSession
    candidates = sinks.written(ingest.marketing_candidates(messages.parse_messages(batch), own_terms), "ingest-batch")
    earlier = sinks.read_appended(spark, f"{target}/emails", "email_id string, received_day date, batch_id long")
    known = sinks.read_current(spark, f"{target}/known").select("email_id", "received_day").unionByName(
        earlier.filter(F.col("batch_id") < batch_id).drop("batch_id"))
    rows = ingest.shape_email_rows(ingest.new_email_rows(candidates, ingest.known_on_days(known, candidates)), F.current_timestamp())
    rows = rows.withColumns({"received_day": ingest.received_day("date_received"), "batch_id": F.lit(batch_id).cast("long")})
    # A day's rows go to one task, or to a few where they are many, so that a day gets few files.
    sinks.replace_partitions(rows.hint("rebalance", "received_day"), f"{target}/emails", ["received_day", "batch_id"])


def start_ingest_stream(spark: SparkSession, source: str, emails: DataFrame, target: str, checkpoint: str,
                        files_per_batch: int | None = 1, own_terms: Sequence[str] = (), available_now: bool = True):
    """Start the stream over parquet files of raw messages under ``source``; returns the query.

    ``emails`` are the emails stored before the stream first started.
    """
    store_known_ids(emails, target)
    stream = file_stream(spark, source, RAW_SCHEMA, files_per_batch)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, target, own_terms))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def appended_rows(spark: SparkSession, target: str) -> DataFrame:
    """Every row the stream has appended; none if it found no new mail."""
    return sinks.read_appended(spark, f"{target}/emails", APPENDED_SCHEMA)
