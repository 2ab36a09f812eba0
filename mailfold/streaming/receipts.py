"""Keep signup receipt counters current while emails stream in.

Each micro-batch's matches are computed with the batch operators and stored
as an increment snapshot under ``increments/batch_id=<n>`` (overwritten on
replay), so a batch replayed after a restart cannot double-count.  The
current state is the starting signups plus the sum of all increments.  Every
``FOLDED`` batches the increments of finished batches are added up in a
snapshot, so that reading the state costs the same after any number of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import signups
from ..sources import sinks
from .source import file_stream

INCREMENT_SCHEMA = ("signup_id string, brand_name string, brand_domain string, signup_status string, "
                    "_matches long, _first timestamp, _last timestamp")


def starting_signups(signup_rows: DataFrame) -> DataFrame:
    """One row per signup id: the repeated row with the largest counter (then the larger values)."""
    fields = [c for c in signup_rows.columns if c != "signup_id"]
    counter = F.coalesce("total_emails_received", F.lit(0)).alias("_counter")
    return (signup_rows.groupBy("signup_id")
            .agg(F.max(F.struct(counter, *fields)).alias("_s"))
            .select("signup_id", *[F.col(f"_s.{c}") for c in fields]))


FOLDED = 50  # batches between two foldings


def _summed(increments: DataFrame) -> DataFrame:
    return (increments.groupBy("signup_id", "brand_name", "brand_domain", "signup_status")
            .agg(F.sum("_matches").alias("_matches"), F.min("_first").alias("_first"), F.max("_last").alias("_last")))


def received_so_far(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """The folded increments and those of later batches (up to ``before``), added up."""
    through = sinks.current_version(spark, f"{target}/folded")
    rows = sinks.read_appended(spark, f"{target}/increments", INCREMENT_SCHEMA + ", batch_id long")
    if before is not None:
        rows = rows.filter(F.col("batch_id") < before)
    if through is not None:
        rows = rows.filter(F.col("batch_id") > through)
        return _summed(rows.drop("batch_id").unionByName(sinks.read_current(spark, f"{target}/folded")))
    return _summed(rows)


def receipts_batch(batch: DataFrame, batch_id: int, start: DataFrame, legacy: DataFrame, target: str,
                   folded: int = FOLDED) -> None:
    """Store one batch's increments; now and then fold those of the batches before it, which can't be replayed."""
    totals = signups.receipt_totals(start, signups.email_brands(batch, legacy))
    sinks.replace_partitions(totals.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{target}/increments", ["batch_id"])
    through = sinks.current_version(batch.sparkSession, f"{target}/folded")
    if batch_id - 1 - (-1 if through is None else through) >= folded:
        sinks.write_snapshot(received_so_far(batch.sparkSession, target, batch_id), f"{target}/folded", version=batch_id - 1)


def start_receipts_stream(spark: SparkSession, emails_source: str, emails_schema, signup_rows: DataFrame,
                          legacy: DataFrame, target: str, checkpoint: str, files_per_batch: int | None = 1,
                          available_now: bool = True, folded: int = FOLDED):
    """Start the stream over parquet files of emails under ``emails_source``; returns the query."""
    start = starting_signups(signup_rows)
    stream = file_stream(spark, emails_source, emails_schema, files_per_batch)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: receipts_batch(df, bid, start, legacy, target, folded))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_receipts(spark: SparkSession, signup_rows: DataFrame, target: str) -> DataFrame:
    """Starting signups with every stored increment applied, one row per signup id."""
    return signups.apply_receipts(starting_signups(signup_rows), received_so_far(spark, target))
