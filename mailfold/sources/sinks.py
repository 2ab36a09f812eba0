"""Table sinks: snapshots, keyed merges and batch partitions that never overwrite what is being read.

A changed table is written as a new snapshot folder ``<target>/snapshot=<n>``,
and a row appended to the small table ``<target>/log`` makes it current.  A
failed write leaves the previous snapshot current.  Tables that change in few
places are partitioned by a hash of their key, and only the parts that a batch
touches are written again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def read_if_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The parquet table at ``path``, or None if nothing was ever written there; other failures are raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written to the shared working folder and read back, for jobs that read them more than once."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _newest(spark: SparkSession, target: str):
    """The last row of the snapshot log: number, name and version; None for a new table."""
    log = read_if_written(spark, f"{target}/log", "number long, name string, version long")
    return None if log is None else log.orderBy(F.desc("number"), F.desc("name")).first()


def current_snapshot(spark: SparkSession, target: str) -> str | None:
    """Path of the current snapshot of ``target``, or None for a new table."""
    newest = _newest(spark, target)
    return f"{target}/{newest.name}" if newest else None


def current_version(spark: SparkSession, target: str) -> int | None:
    """The version that the current snapshot was written as, if any."""
    newest = _newest(spark, target)
    return newest.version if newest else None


def read_current(spark: SparkSession, target: str) -> DataFrame | None:
    path = current_snapshot(spark, target)
    return spark.read.parquet(path) if path else None


def write_snapshot(df: DataFrame, target: str, partition_by: list[str] | None = None, version: int | None = None) -> str:
    """Write ``df`` as a new snapshot of ``target`` and make it current; returns its path."""
    name = f"snapshot={uuid.uuid4().hex}"
    path = f"{target}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _point_to(df.sparkSession, target, name, version)
    return path


def _point_to(spark: SparkSession, target: str, name: str, version: int | None = None) -> None:
    """Make ``name`` the current snapshot: one more row, in a file of its own."""
    newest = _newest(spark, target)
    row = spark.createDataFrame([((newest.number if newest else 0) + 1, name, version)], "number long, name string, version long")
    row.coalesce(1).write.mode("append").parquet(f"{target}/log")


def replace_partitions(df: DataFrame, target: str, partition_by: list[str]) -> None:
    """Write the partitions that ``df`` has rows for in place of the old ones; all others keep their files."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(target))


def replace_parts(df: DataFrame, target: str, part: str) -> None:
    """As ``replace_partitions``, for rows that were read from ``target`` itself.

    They are first written to the shared working folder, so that a replacement
    that breaks off can be repeated from there.
    """
    staged = fresh_dir(df.sparkSession, "merged-parts")
    df.write.parquet(staged)
    try:
        replace_partitions(df.sparkSession.read.parquet(staged).repartition(part), target, [part])
    except Exception as broken:
        raise RuntimeError(f"{target} is incomplete: call replace_partitions with the rows of {staged}") from broken


def append_rows(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Append to an append-only table folder (no snapshots)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def read_appended(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The named columns of an append-only table; no rows if nothing was ever written there.

    Only a missing folder counts as empty: any other failure to read is raised.
    """
    nothing = spark.createDataFrame([], schema)
    rows = read_if_written(spark, target, schema)
    return nothing if rows is None else rows.select(*nothing.columns)


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 1000) -> None:
    """Copy rows to a relational database table in batches (the caller's database applies upserts)."""
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties))


def write_table(df: DataFrame, target: str, mode: str = "append", day_column: str | None = None) -> None:
    """Load rows into a table folder: ``append`` (creating it if missing) or ``replace`` (a new snapshot).

    With ``day_column`` the rows are partitioned by the UTC date of that
    timestamp (column ``day``), so readers filtering on a day range read only
    those folders.  Replacing never deletes the earlier data: it writes a new
    snapshot and moves the table's pointer to it (see ``read_current``).
    """
    partition_by = None
    if day_column:
        df = df.withColumn("day", F.to_date(F.col(day_column)))
        partition_by = ["day"]
    if mode == "append":
        append_rows(df, target, partition_by)
    elif mode == "replace":
        write_snapshot(df, target, partition_by)
    else:
        raise ValueError(f"unknown write mode: {mode}")
