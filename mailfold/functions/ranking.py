"""Global ranks without funnelling every row through one task.

A ``row_number()`` over a window with no partition moves the whole input to
a single task.  ``global_row_number`` instead range-partitions the rows on
the ranking order, numbers rows inside each partition, and adds the row
counts of all earlier partitions, which form a table of one row per
partition.  The sorted stage is checkpointed to the shared working folder so
that both passes see the same partitions and the lineage is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order``; ``order`` must be a total order (end it with a key)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    staged = (df.repartitionByRange(*order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS))
              .checkpoint(eager=True))
    sizes = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = staged.join(F.broadcast(offsets), "_pid")
    return (ranked.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("int"))
            .drop("_pid", "_local", "_offset"))


def bounded_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Rank rows of a result already cut to a small, fixed size (a top-k)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
