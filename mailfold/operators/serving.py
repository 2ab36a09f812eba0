"""What changed between two states of the serving tables.

Rows are compared by a hash of each column, so that only keys and numbers are
shuffled; the changed rows themselves are fetched afterwards by key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

KEYS = {"campaigns": "email_id", "stores": "store_id"}


def _column_hash(rows: DataFrame, name: str) -> Column:
    """A hash that tells NULL, empty and repeated values of arrays apart too."""
    nested = isinstance(rows.schema[name].dataType, ArrayType)
    return F.xxhash64(F.col(name).isNull(), F.to_json(F.struct(name)) if nested else F.col(name))


def table_changes(current: DataFrame, earlier: DataFrame, key: str) -> DataFrame:
    """row_key, change (``insert`` or ``update``) and changed_columns of rows that ``earlier`` lacks or has otherwise."""
    names = sorted(c for c in current.columns if c != key)

    def hashed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col(key).alias("row_key"), F.array(*(_column_hash(rows, c) for c in names)).alias(name))

    both = hashed(current, "_new").join(hashed(earlier, "_old"), "row_key", "left")
    differing = F.filter(F.array(*(F.when(F.get("_new", i) != F.get("_old", i), name) for i, name in enumerate(map(F.lit, names)))),
                         lambda c: c.isNotNull())
    return both.filter("_old is null or _new != _old").select(
        "row_key", F.when(F.col("_old").isNull(), "insert").otherwise("update").alias("change"),
        F.when(F.col("_old").isNotNull(), differing).alias("changed_columns"))


def serving_changes(current: dict[str, DataFrame], earlier: dict[str, DataFrame]) -> DataFrame:
    """The changes of all serving tables, with their ``table_name``."""
    return reduce(DataFrame.unionByName, (
        table_changes(current[name], earlier[name], key).select(F.lit(name).alias("table_name"), "*") for name, key in KEYS.items()))


def changed_rows(changes: DataFrame, current: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The changed rows of each table with all their columns, ready to upsert by key."""
    return {name: current[name].join(changes.filter(F.col("table_name") == name).select(F.col("row_key").alias(key)), key, "left_semi")
            for name, key in KEYS.items()}


def records(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows as table, key, JSON payload and a digest of it."""
    payload = {name: F.to_json(F.struct(*rows.columns)) for name, rows in tables.items()}
    return reduce(DataFrame.unionByName, (
        rows.select(F.lit(name).alias("table"), F.col(KEYS[name]).alias("key"), payload[name].alias("payload"),
                    F.md5(payload[name]).alias("digest")) for name, rows in tables.items()))
