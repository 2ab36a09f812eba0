"""Revenue bands of stores that send us mail.

The question behind the flagship report: how many of the brands that email
us fall in each yearly-sales band?  Sales are stored in cents.

Matching a store to a sender is an OR of three equalities (same domain, or
``www.`` added on either side).  Written as an OR, Spark can only plan a
nested-loop join.  Here the sender side carries every spelling it may match
as an array, which is exploded, so the join is a plain equi-join on one key
and Spark is free to choose a hash or sort-merge plan.  The sender side is
reduced to distinct domains first, so mail bodies never enter the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Band labels, in band order, with their exclusive upper bounds in dollars.
REVENUE_BANDS = (
    ("< $100K", 100_000),
    ("$100K - $500K", 500_000),
    ("$500K - $1M", 1_000_000),
    ("$1M - $5M", 5_000_000),
    ("$5M - $10M", 10_000_000),
    ("$10M - $50M", 50_000_000),
    ("$50M+", None),
)


def _band_columns(dollars: Column) -> tuple[Column, Column]:
    label, order = None, None
    for i, (name, upper) in enumerate(REVENUE_BANDS, start=1):
        cond = dollars < upper if upper is not None else F.lit(True)
        label = F.when(cond, name) if label is None else label.when(cond, name)
        order = F.when(cond, i) if order is None else order.when(cond, i)
    return label, order


def revenue_band(cents: Column) -> Column:
    """The band of yearly sales in cents; NULL without positive sales."""
    return F.when(cents > 0, _band_columns(cents / F.lit(100.0))[0])


def band_revenue(stores: DataFrame) -> DataFrame:
    """Stores with positive sales, with dollars, ``revenue_band`` and ``band_order``."""
    dollars = F.col("estimated_sales_yearly") / F.lit(100.0)
    label, order = _band_columns(dollars)
    return (stores.filter(F.col("estimated_sales_yearly") > 0)
            .withColumn("revenue_dollars", dollars)
            .withColumn("revenue_band", label)
            .withColumn("band_order", order.cast("int")))


def _www_variants(domain: Column) -> Column:
    """The spellings a store domain equal to ``domain`` up to a ``www.`` may have."""
    stripped = F.when(domain.startswith("www."), F.substring(domain, 5, 1 << 30))
    return F.array_distinct(F.filter(F.array(domain, F.concat(F.lit("www."), domain), stripped),
                                     lambda x: x.isNotNull()))


def sender_domains_from_addresses(emails: DataFrame) -> DataFrame:
    """Distinct lower-cased text after the first ``@`` of addresses like ``x@y.z``."""
    addr = F.col("sender_email")
    domain = F.lower(F.regexp_extract(addr, "@(.+)", 1))
    return (emails.filter(addr.isNotNull() & addr.rlike(r"@.+\..+"))
            .select(domain.alias("domain")).distinct())


def match_stores(stores: DataFrame, emails: DataFrame) -> DataFrame:
    """Store-sender pairs: the store's lower ``platform_domain`` equals the sender domain,
    or equals it with ``www.`` added on either side.  Every pair is kept, so a store
    with senders ``x`` and ``www.x`` appears twice."""
    senders = (sender_domains_from_addresses(emails)
               .select("domain", F.explode(_www_variants(F.col("domain"))).alias("_key")))
    keyed = stores.withColumn("_key", F.lower("platform_domain"))
    return keyed.join(senders, "_key", "inner").drop("_key")


def revenue_band_report(stores: DataFrame, emails: DataFrame) -> DataFrame:
    """Per band: distinct sending stores and min, max and mean dollars over store-sender pairs."""
    pairs = match_stores(band_revenue(stores), emails)
    return (pairs.groupBy("revenue_band", "band_order")
            .agg(F.countDistinct("platform_domain").alias("stores"),
                 F.min("revenue_dollars").alias("min_revenue"),
                 F.max("revenue_dollars").alias("max_revenue"),
                 F.avg("revenue_dollars").alias("avg_revenue"))
            .orderBy("band_order"))


def stores_with_email(stores: DataFrame, emails: DataFrame) -> DataFrame:
    """Stores with any mail whose stored ``sender_domain`` equals ``platform_domain``, or
    equals it with ``www.`` added, or is it without ``www.`` (case-sensitive).  A semi-join:
    each store once."""
    senders = (emails.select("sender_domain").filter(F.col("sender_domain").isNotNull()).distinct()
               .select(F.explode(_www_variants(F.col("sender_domain"))).alias("platform_domain"))
               .distinct())
    return stores.join(senders, "platform_domain", "left_semi")


def revenue_band_summary(stores: DataFrame, emails: DataFrame) -> DataFrame:
    """Per band: distinct stores with mail and their mean dollars, rounded to whole dollars."""
    sending = stores_with_email(band_revenue(stores), emails)
    return (sending.groupBy("revenue_band", "band_order")
            .agg(F.countDistinct("platform_domain").alias("stores"),
                 F.round(F.avg("revenue_dollars"), 0).alias("avg_revenue"))
            .orderBy("band_order"))
