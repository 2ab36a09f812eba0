"""Jobs over model annotations and the campaign mart behind the campaign browser."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import assets, brands, campaigns, deals, serving, stores
from ..sources import sinks
from ..sources.tables import Tables

AS_OF = "2024-07-01 00:00:00"

# Catalogue columns the mart and the detail drawer read; other document fields stay unscanned.
MART_STORE_COLUMNS = ("store_id", "merchant_name", "estimated_sales_yearly")
DETAIL_STORE_COLUMNS = MART_STORE_COLUMNS + ("description", "about_us", "location", "state", "country_code")


def _mart(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return campaigns.build_campaign_mart(t.analyses, t.emails,
                                         stores.flatten_stores(t.store_docs, columns=MART_STORE_COLUMNS), as_of)


def build_campaign_mart(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """One denormalised campaign row per annotated email id."""
    return _mart(spark, base, as_of).select(*campaigns.MART_COLUMNS)


def refresh_campaign_mart(spark: SparkSession, base: str, target: str, as_of=AS_OF) -> str:
    """Upsert the freshly built mart into the campaigns table at ``target``.

    Writes the next snapshot beside the current one and returns its path;
    readers switch to it, and the path being read is never overwritten.
    """
    fresh = _mart(spark, base, as_of)
    current = sinks.read_current(spark, target)
    snapshot = fresh if current is None else campaigns.upsert(current, fresh, "email_id", as_of)
    return sinks.write_snapshot(snapshot, target)


def extract_campaign_attributes(spark: SparkSession, base: str) -> DataFrame:
    """The twelve scalar annotation attributes of every analysis."""
    return campaigns.extract_campaign_attributes(Tables(spark, base).analyses)


def explode_content_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Every visual content block of every annotation."""
    return campaigns.explode_content_blocks(Tables(spark, base).analyses)


def profile_json_keys(spark: SparkSession, base: str, keywords=("discount", "design", "product")) -> DataFrame:
    """Key paths of annotation documents whose names hold the keywords."""
    return campaigns.profile_json_keys(Tables(spark, base).analyses, keywords)


def repair_annotations(spark: SparkSession, base: str) -> DataFrame:
    """Structured annotations recovered from loose model output."""
    return campaigns.repair_annotations(Tables(spark, base).analyses)


def present_campaigns(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Campaign rows with display defaults and revenue labels."""
    return campaigns.present_campaigns(_mart(spark, base, as_of))


def campaign_page(spark: SparkSession, base: str, as_of=AS_OF, brand=None, theme=None, level=None,
                  search=None, date_range="all", limit: int = 50, offset: int = 0) -> DataFrame:
    """One page of the campaign browser."""
    return campaigns.campaign_page(_mart(spark, base, as_of), as_of, brand, theme, level, search,
                                   date_range, limit, offset)


def warehouse_campaign_search(spark: SparkSession, base: str, as_of=AS_OF, search="sale", brand=None, theme=None, level=None,
                              date_range=None) -> DataFrame:
    """Every campaign matching a warehouse search, which looks at store ids too."""
    return campaigns.warehouse_search(_mart(spark, base, as_of), as_of, search, brand, theme, level, date_range)


def reconcile_screenshots(spark: SparkSession, base: str) -> DataFrame:
    """Stored screenshots matched with the annotations that refer to them."""
    t = Tables(spark, base)
    return assets.reconcile_screenshots(t.assets, t.analyses, t.legacy_analyses)


def campaign_detail(spark: SparkSession, base: str, email_id: str | None = None, as_of=AS_OF) -> DataFrame:
    """One campaign with its store's details; by default the newest campaign."""
    t = Tables(spark, base)
    wanted = F.col("email_id") == (email_id or campaigns.newest_campaign(t.analyses, t.emails))  # reaches both scans
    catalogue = stores.flatten_stores(t.store_docs, columns=DETAIL_STORE_COLUMNS)
    mart = campaigns.build_campaign_mart(t.analyses.filter(wanted), t.emails.filter(wanted), catalogue, as_of)
    return campaigns.campaign_detail(mart, catalogue)


def campaign_facets(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Filter choices of the campaign browser."""
    return campaigns.campaign_facets(_mart(spark, base, as_of))


def campaign_stats(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Headline numbers of the campaign browser."""
    return campaigns.campaign_stats(_mart(spark, base, as_of))


def campaign_calendar(spark: SparkSession, base: str) -> DataFrame:
    """How themes and discounts move through the year, per week and store category, with totals."""
    catalogue = stores.flatten_stores(Tables(spark, base).store_docs, columns=("store_id", "categories"))
    return campaigns.campaign_calendar(_mart(spark, base), catalogue)


def brand_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Each store's campaign volume, discounts and personalisation beside its peers in the revenue band."""
    mart = _mart(spark, base).select("store_id", "estimated_revenue", "personalization_used",
                                     campaigns.stated_discount(F.col("discount_percent")).alias("discount"))
    return brands.brand_benchmark(mart)


def effective_campaigns(spark: SparkSession, base: str, min_score: int = 7) -> DataFrame:
    """High-scoring legacy annotations."""
    return campaigns.effective_campaigns(Tables(spark, base).legacy_analyses, min_score)


def brand_domain_groups(spark: SparkSession, base: str) -> DataFrame:
    """Sender domains grouped by subdomain and shared reply-to links."""
    from ..operators import graph
    return graph.brand_domain_groups(Tables(spark, base).emails)


def annotate_emails(spark: SparkSession, base: str, as_of=AS_OF, annotator=None, renderer=None,
                    days: int = 7) -> DataFrame:
    """Annotate the pending work queue.

    Without a vision model, theme, tone and flow type come from models learned from
    reviewed mail, and the rest from what the text states.
    """
    from ..operators import annotate, labels, mailbox
    t = Tables(spark, base)
    queue = mailbox.pending_analysis(t.emails, t.analyses, as_of, days).select("email_id")
    bodies = mailbox.latest_rows(t.emails.join(queue, "email_id", "left_semi")
                                 .select("email_id", "sender_email", "sender_domain", "subject", "date_received",
                                         "text_content", "html_content", "processed_at"))
    if annotator is None:
        bodies, annotator = labels.apply_labels(labels.fit_labels(t.reviewed_emails), bodies), annotate.text_annotator
    return annotate.annotate_emails(bodies.drop("processed_at"), annotator, renderer, as_of)


def serving_tables(spark: SparkSession, analyses: DataFrame, emails: DataFrame, store_docs: DataFrame) -> dict[str, DataFrame]:
    """The tables of the serving database: campaigns by email id and stores by store id."""
    catalogue = stores.flatten_stores(store_docs, columns=stores.CATALOGUE_COLUMNS)
    mart = campaigns.build_campaign_mart(analyses, emails, catalogue, AS_OF).select(*campaigns.MART_COLUMNS)
    return {"campaigns": mart, "stores": catalogue.filter(F.col("store_id").isNotNull())}


def publish_serving_tables(spark: SparkSession, base: str, url: str | None = None, published: str | None = None,
                           properties: dict | None = None) -> DataFrame:
    """The records to upsert into the serving database, as table, key and JSON payload.

    ``published`` is a folder that remembers what was published last: only new and
    changed records are returned then.  With a JDBC ``url`` they are also written to
    the table ``serving_records``, and remembered once that has succeeded.
    """
    t = Tables(spark, base)
    records = serving.records(serving_tables(spark, t.analyses, t.emails, t.store_docs))
    last = sinks.read_current(spark, published) if published else None
    changed = records if last is None else records.join(last, ["table", "key", "digest"], "left_anti")
    if url:
        changed = sinks.written(changed, "serving-records")
        sinks.publish_jdbc(changed.drop("digest"), url, "serving_records", properties or {})
        if published:
            sinks.write_snapshot(records.select("table", "key", "digest"), published)
    return changed.drop("digest")


def deal_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures of the deal board."""
    return deals.deal_kpis(Tables(spark, base).deals)


def filter_deals(spark: SparkSession, base: str, text: str = "", stage: str = "all") -> DataFrame:
    """The deal board's lists after search and stage filter; by default the whole board."""
    return deals.filter_deals(Tables(spark, base).deals, text, stage)
