"""Follow signup-bot logs as a stream and report activity sessions.

A session closes when the next attempt comes more than five minutes after
the previous one, so the gaps between sessions are the bot's stalls.

Sessions form one time line, which a grouped aggregation could only hold
under a single key, in one task.  Instead ``sessionize`` is a distributed
gaps-and-islands job: attempts collapse to their distinct timestamps
(partial aggregates, so a burst at one instant costs one row per task), the
timestamps are range-partitioned by time, each partition finds its own gaps,
and one row per partition stitches the boundaries and numbers the sessions.

The stream appends each micro-batch's parsed attempts under its own batch
partition (a replayed batch rewrites only itself) and then re-sessionizes
only the time range the new attempts can touch: the new attempts' span
widened to every stored session within five minutes of it.  Lines may
arrive weeks late; they merge into, or split off, exactly the sessions they
belong to, and the result always equals sessionizing everything at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import ensure_checkpoint_dir
from ..sources import attempt_logs, sinks
from .source import file_stream

LOG_SCHEMA = "source_file string, line_no long, line string"
# Attempts at most this far apart share a session (a gap of exactly five minutes keeps it open).
GAP_MICROS = 5 * 60 * 1_000_000
SESSION_TAIL = "INTERVAL 5 MINUTES"
SESSION_COLUMNS = ("session_start", "session_end", "attempts", "successes", "failures", "domains")


def session_ids(times: DataFrame) -> DataFrame:
    """Rows with distinct ``ts`` get ``_sid`` = 1, 2, ... numbering their sessions in time order.

    The range-partitioned stage is checkpointed to the shared working folder,
    so every pass sees the same partitions; the per-partition tables (last
    time, number of session starts) have one row per partition.
    """
    ensure_checkpoint_dir(times.sparkSession)
    staged = (times.repartitionByRange("ts").sortWithinPartitions("ts")
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    in_part = Window.partitionBy("_pid").orderBy("ts")
    by_part = Window.orderBy("_pid")
    edges = (staged.groupBy("_pid").agg(F.max("ts").alias("_last"))
             .select("_pid", F.lag("_last").over(by_part).alias("_prev_part")))
    previous = F.coalesce(F.lag("ts").over(in_part), F.col("_prev_part"))
    flagged = (staged.join(F.broadcast(edges), "_pid")
               .withColumn("_start", (previous.isNull()
                                      | (F.unix_micros("ts") - F.unix_micros(previous) > GAP_MICROS)).cast("long")))
    counts = flagged.groupBy("_pid").agg(F.sum("_start").alias("_n"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(by_part.rowsBetween(Window.unboundedPreceding, -1)),
                                               F.lit(0)).cast("long").alias("_offset"))
    local = F.sum("_start").over(in_part.rowsBetween(Window.unboundedPreceding, 0))
    return (flagged.withColumn("_local", local)
            .join(F.broadcast(offsets), "_pid")
            .withColumn("_sid", F.col("_offset") + F.col("_local"))
            .drop("_pid", "_prev_part", "_start", "_local", "_offset"))


def sessionize(parsed: DataFrame) -> DataFrame:
    """Sessions of attempts: start, end (last attempt plus five minutes), attempts, successes,
    failures and distinct lower-cased domains."""
    events = (parsed.select(F.col("signup_timestamp").alias("ts"), "success", F.lower("domain").alias("domain"))
              .filter(F.col("ts").isNotNull()))
    per_time = events.groupBy("ts").agg(F.count(F.lit(1)).alias("_n"),
                                        F.count_if(F.col("success") == F.lit(True)).alias("_ok"),
                                        F.count_if(F.col("success") == F.lit(False)).alias("_failed"))
    timed = session_ids(per_time)
    totals = timed.groupBy("_sid").agg(F.min("ts").alias("session_start"), F.max("ts").alias("_last"),
                                       F.sum("_n").alias("attempts"), F.sum("_ok").alias("successes"),
                                       F.sum("_failed").alias("failures"))
    domains = (events.select("ts", "domain").filter(F.col("domain").isNotNull()).distinct()
               .join(timed.select("ts", "_sid"), "ts")
               .select("_sid", "domain").distinct()
               .groupBy("_sid").agg(F.count(F.lit(1)).alias("domains")))
    return (totals.join(domains, "_sid", "left")
            .select("session_start", (F.col("_last") + F.expr(SESSION_TAIL)).alias("session_end"),
                    F.col("attempts").cast("long"), F.col("successes").cast("long"),
                    F.col("failures").cast("long"), F.coalesce("domains", F.lit(0)).cast("long").alias("domains")))


def _merge_batch(spark: SparkSession, events_dir: str, sessions_target: str, batch_id: int) -> None:
    """Re-sessionize the time range this batch's attempts can touch and write the next snapshot."""
    fs, batch_path = sinks.filesystem(spark, f"{events_dir}/batch_id={batch_id}")
    if not fs.exists(batch_path):
        return  # an empty batch writes no partition and changes no session
    ts = F.col("signup_timestamp")
    micros = F.unix_micros(ts)
    span = (spark.read.parquet(f"{events_dir}/batch_id={batch_id}")
            .agg(F.min(micros).alias("a"), F.max(micros).alias("b")).collect()[0])
    old = sinks.read_current(spark, sessions_target)
    everything = spark.read.parquet(events_dir)
    if old is None:
        sinks.write_snapshot(sessionize(everything), sessions_target)
        return
    if span.a is None:
        return
    start, last = F.unix_micros("session_start"), F.unix_micros("session_end") - GAP_MICROS
    near = old.filter((start <= span.b + GAP_MICROS) & (last >= span.a - GAP_MICROS))
    reach = near.agg(F.min(start).alias("lo"), F.max(last).alias("hi")).collect()[0]
    lo = min(x for x in (span.a, reach.lo) if x is not None)
    hi = max(x for x in (span.b, reach.hi) if x is not None)
    redone = sessionize(everything.filter((micros >= lo) & (micros <= hi)))
    kept = old.filter((last < lo) | (start > hi))
    sinks.write_snapshot(kept.select(*SESSION_COLUMNS).unionByName(redone.select(*SESSION_COLUMNS)),
                         sessions_target)


def start_progress_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                          files_per_batch: int | None = 1, available_now: bool = True):
    """Start the session stream over parquet files of log lines under ``source``.

    Parsed attempts go to ``target/events`` (one partition per batch id) and
    the session table to ``target/sessions`` as snapshots.
    """
    lines = file_stream(spark, source, LOG_SCHEMA, files_per_batch)
    parsed = attempt_logs.parse_attempt_logs(lines).select("source_file", "line_no", "signup_timestamp",
                                                           "success", "domain")
    events_dir = f"{target}/events"

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(events_dir))
        _merge_batch(batch.sparkSession, events_dir, f"{target}/sessions", batch_id)

    writer = (parsed.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_sessions(spark: SparkSession, target: str) -> DataFrame:
    sessions = sinks.read_current(spark, f"{target}/sessions")
    if sessions is None:
        return spark.createDataFrame([], ", ".join(
            f"{c} {'timestamp' if c.startswith('session') else 'bigint'}" for c in SESSION_COLUMNS))
    return sessions
