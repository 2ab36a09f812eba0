"""Follow signup-bot logs as a stream and keep attempts, successes and failures per hour.

Each micro-batch's lines are counted per hour and stored as increments under
the batch's own id, so a batch replayed after a restart counts once.  An hour is
closed when the batches before hold lines from over ``PATIENCE`` after its end.
Lines of a closed hour are written aside with their file and number, and added
when the hours are read.  Nothing is lost, and the sum depends neither on how
lines are split into batches nor on restarts.

Counts are partial aggregates, so a burst within an hour costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import attempt_logs, sinks
from .progress import LOG_SCHEMA
from .source import file_stream

PATIENCE = "INTERVAL 2 HOURS"  # how long after its end an hour stays open
FOLDED = 50  # batches between two foldings
HOURS = "hour_start timestamp, source_file string, line_no long, attempts long, successes long"


def count_lines(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Attempts and successes per hour of a batch; lines of hours that ``stored`` shows as closed stay apart."""
    newest = stored.agg(F.max("hour_start").alias("_newest"))
    hour = F.date_trunc("hour", "signup_timestamp")
    late = F.coalesce(hour + F.expr("INTERVAL 1 HOUR") + F.expr(PATIENCE) <= F.col("_newest"), F.lit(False))
    return (lines.crossJoin(F.broadcast(newest))
            .groupBy(hour.alias("hour_start"), F.when(late, F.col("source_file")).alias("source_file"),
                     F.when(late, F.col("line_no")).alias("line_no"))
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("success")).alias("successes")))


def _combined(rows: DataFrame) -> DataFrame:
    """One row per hour, late lines included."""
    return (rows.groupBy("hour_start").agg(F.sum("attempts").alias("attempts"), F.sum("successes").alias("successes"))
            .select("hour_start", F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("long").alias("line_no"),
                    "attempts", "successes"))


def counted_hours(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """Attempts and successes per hour in all batches (up to ``before``), old ones from their folded snapshot."""
    through = sinks.current_version(spark, f"{target}/folded")
    rows = sinks.read_appended(spark, f"{target}/hours", HOURS + ", batch_id long")
    if before is not None:
        rows = rows.filter(F.col("batch_id") < before)
    if through is not None:
        rows = rows.filter(F.col("batch_id") > through)
        return _combined(rows.drop("batch_id").unionByName(sinks.read_current(spark, f"{target}/folded")))
    return _combined(rows)


def late_lines(spark: SparkSession, target: str) -> DataFrame:
    """The lines that came after their hour was closed, as they were written aside."""
    rows = sinks.read_appended(spark, f"{target}/hours", HOURS)
    return rows.filter("source_file is not null").select("hour_start", "source_file", "line_no")


def start_throughput_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                            files_per_batch: int | None = 1, available_now: bool = True, folded: int = FOLDED):
    """Start the stream over parquet files of log lines under ``source``; returns the query."""
    lines = attempt_logs.parse_attempt_logs(file_stream(spark, source, LOG_SCHEMA, files_per_batch)).select(
        "source_file", "line_no", "signup_timestamp", "success")

    def publish(batch: DataFrame, batch_id: int) -> None:
        counted = count_lines(batch, counted_hours(batch.sparkSession, target, batch_id))
        sinks.replace_partitions(counted.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{target}/hours", ["batch_id"])
        through = sinks.current_version(batch.sparkSession, f"{target}/folded")
        if batch_id - 1 - (-1 if through is None else through) >= folded:
            done = counted_hours(batch.sparkSession, target, batch_id)
            sinks.write_snapshot(done, f"{target}/folded", version=batch_id - 1)

    writer = lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_throughput(spark: SparkSession, target: str) -> DataFrame:
    """Attempts, successes, failures and share of successes per hour, late lines included."""
    attempts, successes = F.sum("attempts"), F.sum("successes")
    return counted_hours(spark, target).groupBy("hour_start").agg(
        attempts.alias("attempts"), successes.alias("successes"), (attempts - successes).alias("failures"),
        (successes / attempts).alias("success_share"))
