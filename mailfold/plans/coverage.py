"""Jobs over the store catalogue and the mail it receives: revenue bands and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import campaigns, revenue, stores
from ..sources import sinks
from ..sources.tables import Tables

STORE_PARTS = 64  # parts of the stores table; a table keeps the number it was created with

# Catalogue columns the sales and revenue jobs read; the rest of each store document is never scanned.
SALES_COLUMNS = ("store_id", "platform_domain", "merchant_name", "estimated_sales_yearly")


def revenue_band_report(spark: SparkSession, base: str) -> DataFrame:
    """How many stores that email us fall in each yearly-sales band, with min, max and mean."""
    t = Tables(spark, base)
    catalogue = stores.flatten_stores(t.store_docs, columns=SALES_COLUMNS)
    return revenue.revenue_band_report(catalogue, t.emails)


def revenue_band_summary(spark: SparkSession, base: str) -> DataFrame:
    """Stores with any mail per band and their mean sales, without join fan-out."""
    t = Tables(spark, base)
    return revenue.revenue_band_summary(stores.flatten_stores(t.store_docs, columns=SALES_COLUMNS), t.emails)


def load_store_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """One current catalogue row per store, with its contact email and email-app install."""
    return stores.store_catalogue(Tables(spark, base).store_docs)


def merge_stores(documents: DataFrame, target: str, as_of, parts: int = STORE_PARTS) -> None:
    """Upsert the stores of ``documents`` into the stores table at ``target``, created if missing.

    The table is partitioned by a hash of the store id, and only the parts that
    hold a store of the batch are read and written again.  A store of the batch
    takes every value from it, NULLs included; ``row_created_at`` stays and
    ``row_updated_at`` becomes ``as_of``.  Running a batch again changes nothing.
    """
    spark, stamp = documents.sparkSession, F.lit(as_of).cast("timestamp")
    part = F.pmod(F.xxhash64("store_id"), F.lit(parts)).cast("int")
    batch = sinks.written(stores.flatten_stores(documents).withColumn("part", part), "store-batch")
    current = sinks.read_if_written(spark, target)
    if current is None:
        rows = batch.withColumns({"row_created_at": stamp, "row_updated_at": stamp})
        return sinks.replace_partitions(rows.repartition("part"), target, ["part"])
    touched = [row.part for row in batch.select("part").distinct().collect()]  # no more than there are parts
    rows = campaigns.upsert(current.filter(F.col("part").isin(touched)).drop("part"), batch.drop("part"), "store_id", as_of,
                            "row_created_at", "row_updated_at")
    sinks.replace_parts(rows.withColumn("part", part), target, "part")


def stored_stores(spark: SparkSession, target: str) -> DataFrame:
    """The stores table that ``merge_stores`` keeps."""
    return spark.read.parquet(target).select(*stores.STORE_COLUMNS, "row_created_at", "row_updated_at")


def store_funnel(spark: SparkSession, base: str) -> DataFrame:
    """How far each catalogue store got from signup attempt to annotated mail."""
    t = Tables(spark, base)
    catalogue = stores.flatten_stores(t.store_docs, columns=("store_id", "estimated_sales_yearly"))
    return stores.store_funnel(catalogue, t.attempts, t.signups, t.emails, t.analyses)


def top_stores_by_sales(spark: SparkSession, base: str, k: int = 10000) -> DataFrame:
    """The largest stores by yearly sales for the serving catalogue."""
    return stores.top_stores_by_sales(stores.flatten_stores(Tables(spark, base).store_docs, columns=SALES_COLUMNS), k)


def uncovered_stores(spark: SparkSession, base: str, exclude=(), use_attempts: bool = True) -> DataFrame:
    """Catalogue stores with no mail and no signup attempt yet."""
    t = Tables(spark, base)
    return stores.uncovered_stores(stores.flatten_stores(t.store_docs, columns=("store_id",)), t.emails,
                                   t.attempts if use_attempts else None, exclude)


def sample_uncovered_stores(spark: SparkSession, base: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable random sample of uncovered stores for the signup bots."""
    return stores.sample_rows(uncovered_stores(spark, base), "store_id", n, seed)


def unknown_sender_domains(spark: SparkSession, base: str) -> DataFrame:
    """Sender domains matching no catalogue store, ranked by mail volume."""
    t = Tables(spark, base)
    return stores.rank_unknown_senders(
        stores.unknown_sender_counts(t.emails, stores.flatten_stores(t.store_docs, columns=("platform_domain",))))


def unknown_sender_summary(spark: SparkSession, base: str) -> DataFrame:
    """Volume summary of mail from senders missing from the catalogue."""
    t = Tables(spark, base)
    return stores.unknown_sender_summary(
        stores.unknown_sender_counts(t.emails, stores.flatten_stores(t.store_docs, columns=("platform_domain",))))


def store_history(spark: SparkSession, base: str) -> DataFrame:
    """What each store was like at any time, as periods without a change."""
    return stores.store_history(Tables(spark, base).store_docs)


def attribute_unknown_senders(spark: SparkSession, base: str) -> DataFrame:
    """The store behind each sender missing from the catalogue, from where the links in its mail lead."""
    t = Tables(spark, base)
    return stores.attribute_unknown_senders(t.emails, stores.flatten_stores(t.store_docs, columns=("store_id", "platform_domain")))
