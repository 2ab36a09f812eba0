"""Read the project's stored tables by name.

A dataset folder holds one parquet file (or folder) per table.  Readers
return lazy DataFrames, so Catalyst prunes columns and pushes filters into
the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "emails", "raw_messages", "analyses", "legacy_analyses", "store_docs", "signups",
    "signup_list", "attempt_logs", "attempts", "activity_state", "signup_pages", "assets", "deals", "reviewed_emails",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table of the dataset folder ``base``."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Attribute access to the tables of one dataset folder: ``Tables(spark, base).emails``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
