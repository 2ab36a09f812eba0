"""Stored tables as file streams, in micro-batches of a number of files or of a size.

Every batch costs a few seconds of its own (offsets, commits, reading what is
stored already), so a backlog of many small files is better read in batches of
a size than file by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = 1 << 30  # stored size of the files in one batch


def file_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None) -> DataFrame:
    """The parquet files under ``source``, ``files_per_batch`` at a time; with None, up to ``BATCH_BYTES`` at a time."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(source)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source)
