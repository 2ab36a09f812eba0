"""The deal pipeline board: stage lists, search and headline figures.

A deal row carries id, company_name, contact_name, email, phone,
deal_value, status (``Trial`` or ``Subscribed``), created_at and an
optional churn_date.  The board shows three lists that may overlap: Trial
and Subscribed by status, Churned by having a churn date.  A churned deal
is labelled ``Churned`` wherever it is shown.

Both jobs are single passes: the search is a filter with one row per deal
and list, and the figures are one global aggregate whose partial sums are
combined across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The board's lists and the filter names that select them.
STAGES = ("trial", "subscribed", "churned")


def _in_stage(stage: str) -> Column:
    if stage == "trial":
        return F.col("status") == "Trial"
    if stage == "subscribed":
        return F.col("status") == "Subscribed"
    if stage == "churned":
        return F.col("churn_date").isNotNull()
    raise ValueError(f"unknown deal stage: {stage}")


def deal_label() -> Column:
    """``Churned`` for a deal with a churn date, else its status."""
    return F.when(F.col("churn_date").isNotNull(), F.lit("Churned")).otherwise(F.col("status"))


def matches_search(text: str) -> Column:
    """Case-insensitive substring match on company, contact or address (NULL text is empty)."""
    needle = F.lit(text.lower())
    return (F.contains(F.lower(F.coalesce("company_name", F.lit(""))), needle)
            | F.contains(F.lower(F.coalesce("contact_name", F.lit(""))), needle)
            | F.contains(F.lower(F.coalesce("email", F.lit(""))), needle))


def filter_deals(deals: DataFrame, text: str = "", stage: str = "all") -> DataFrame:
    """The board's lists after search and stage filter: one row per deal and list it is shown in.

    ``stage`` is ``all`` or one of ``STAGES``; it filters every list, as the
    board does (so ``churned`` also keeps churned deals in the Trial and
    Subscribed lists).  ``board`` names the list, ``label`` the deal's stage.
    """
    keep = matches_search(text)
    if stage != "all":
        keep = keep & _in_stage(stage)
    lists = F.filter(
        F.array(*[F.when(_in_stage(s), F.lit(s.capitalize())) for s in STAGES]), lambda x: x.isNotNull())
    return (deals.filter(keep)
            .select("*", F.explode(lists).alias("board"))
            .select("board", "id", "company_name", "contact_name", "email", "phone", "deal_value", "status",
                    "created_at", "churn_date", deal_label().alias("label")))


def deal_kpis(deals: DataFrame) -> DataFrame:
    """One row: deals, list sizes, subscribed revenue, mean value (NULL as 0) and percent subscribed."""
    value = F.coalesce(F.col("deal_value").cast("double"), F.lit(0.0))
    totals = deals.agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(_in_stage("trial")).alias("trial"),
        F.count_if(_in_stage("subscribed")).alias("subscribed"),
        F.count_if(_in_stage("churned")).alias("churned"),
        F.sum(F.when(_in_stage("subscribed"), value).otherwise(0.0)).alias("subscribed_revenue"),
        F.sum(value).alias("_value"))
    n = F.col("deals")
    return totals.select(
        "deals", "trial", "subscribed", "churned",
        F.coalesce("subscribed_revenue", F.lit(0.0)).alias("subscribed_revenue"),
        F.when(n > 0, F.col("_value") / n).otherwise(0.0).alias("avg_deal_value"),
        F.when(n > 0, F.col("subscribed") * 100.0 / n).otherwise(0.0).alias("subscribed_pct"))
