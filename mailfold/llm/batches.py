"""Row-wise Python over Arrow batches, with texts as bytes and bounded memory."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir

WORD_BREAKS = b" \t\n\x0b\x0c\r"  # exactly the bytes that bytes.split() splits on


def text_bytes(column: str = "text"):
    """A text column as UTF-8 bytes; NULL becomes the empty text."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written to the shared working folder and read back.

    Spark deletes the shuffle files of the write when it is done, so that a
    chain of steps needs the disk of one.
    """
    spark = df.sparkSession
    path, before = fresh_dir(spark, purpose), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


def worker_state(name: str, make: Callable):
    """An object that a Python worker keeps from task to task, made on first use."""
    kept = sys.modules.setdefault("_corpus_worker", types.ModuleType("_corpus_worker")).__dict__
    if name not in kept:
        kept[name] = make()
    return kept[name]


def map_texts(docs: DataFrame, measure: Callable[[], Callable[[bytes], tuple]], schema: str,
              keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns plus the columns that a function computes from each whole text.

    ``measure()`` runs once per task and returns the function from a text's
    bytes to a tuple of values, in the order of ``schema``.  Only the named
    columns and the text leave the scan.
    """
    source = docs.select(*[F.col(c) for c in keep], text_bytes().alias("_text"))
    types = source.select(*keep).schema
    out = DataFrameSchema.parse(docs, types, schema)

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = measure()
        for batch in stream:
            texts = batch.column(len(keep))
            values = [one(t.as_py()) for t in texts]
            columns = list(zip(*values)) if values else [()] * (len(out.names) - len(keep))
            arrays = [batch.column(i) for i in range(len(keep))]
            arrays += [pa.array(c, type=t) for c, t in zip(columns, out.arrow)]
            yield pa.RecordBatch.from_arrays(arrays, names=out.names)

    return source.mapInArrow(run, out.spark)


class DataFrameSchema:
    """The Spark schema, Arrow types and names of a result: kept columns, then computed ones."""

    def __init__(self, spark_schema, arrow, names):
        self.spark, self.arrow, self.names = spark_schema, arrow, names

    @classmethod
    def parse(cls, docs: DataFrame, kept, schema: str) -> "DataFrameSchema":
        from pyspark.sql.pandas.types import to_arrow_type
        from pyspark.sql.types import StructType

        new = StructType.fromDDL(schema)
        full = StructType(list(kept.fields) + list(new.fields))
        return cls(full, [to_arrow_type(f.dataType) for f in new.fields], full.names)
