"""Stored screenshots: storage keys, totals and retention."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import or_empty
from . import classify


def asset_keys(emails: DataFrame, prefix: str = "screenshots") -> DataFrame:
    """Storage key ``prefix/domain/yyyyMMdd/hash.png`` of each email's screenshot.

    The domain keeps only a-z, digits, ``-`` and ``_`` (``unknown`` when
    missing); the date is the processing date; the hash is the first 12 hex
    digits of the MD5 of ``sender:subject:raw date``.
    """
    domain = F.coalesce(F.regexp_replace(F.lower("sender_domain"), r"[^a-z0-9_-]", ""), F.lit("unknown"))
    digest = F.substring(F.md5(F.concat_ws(":", or_empty("sender_email"), or_empty("subject"),
                                           or_empty("date_sent"))), 1, 12)
    key = F.concat_ws("/", F.lit(prefix), domain, F.date_format("processed_at", "yyyyMMdd"),
                      F.concat(digest, F.lit(".png")))
    return emails.select("email_id", key.alias("asset_key"))


def asset_stats(assets: DataFrame, prefix: str = "screenshots/") -> DataFrame:
    """Files, bytes and MiB (2 places) of assets under ``prefix``; zeros when none."""
    under = assets.filter(F.col("name").startswith(prefix))
    total = F.coalesce(F.sum("size"), F.lit(0)).cast("long")
    return under.agg(F.count(F.lit(1)).alias("files"), total.alias("bytes")).select(
        "files", "bytes", F.round(F.col("bytes") / F.lit(1048576.0), 2).alias("mib"))


def expired_assets(assets: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Assets created before the retention cut-off; nothing is deleted."""
    return (assets.filter(F.col("created") < classify.since(as_of, days))
            .select("name", "size", "created"))


def reconcile_screenshots(assets: DataFrame, *annotations: DataFrame) -> DataFrame:
    """Per file name: ``used`` (stored and referred to), ``orphan`` (no reference) or ``missing`` (not stored).

    References are the ``screenshot_path`` values of all annotation tables, counted per
    path before they meet the files.  Nothing is deleted.
    """
    paths = reduce(DataFrame.unionByName, (a.select(F.col("screenshot_path").alias("name")) for a in annotations))
    counts = paths.filter("name != ''").groupBy("name").agg(F.count(F.lit(1)).alias("annotations"))
    files = assets.select("name", "size", "created", F.lit(True).alias("_stored"))
    state = (F.when(F.col("_stored").isNull(), "missing").when(F.col("annotations").isNull(), "orphan").otherwise("used"))
    return files.join(counts, "name", "full_outer").select(
        "name", state.alias("state"), "size", "created", F.coalesce("annotations", F.lit(0)).cast("long").alias("annotations"))
