"""Store catalogue: flattening store documents and store coverage.

Store documents arrive in several versions per store, with nested contact,
app and technology lists.  ``flatten_stores`` keeps the newest version of
each store and lifts the nested lists into flat columns without exploding
them, so the catalogue is built in one aggregation.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import rules
from ..functions.domains import domain_key, domain_suffixes, without_scheme
from ..functions.ranking import bounded_row_number, global_row_number
from ..functions.text import contains_any
from .links import kept_hrefs, url_host
from .revenue import revenue_band

EMAIL_APP = "klaviyo"

STORE_COLUMNS = (
    "store_id", "platform_domain", "merchant_name", "platform", "country_code", "region",
    "subregion", "location", "state", "created_at", "last_updated_at", "email", "contact_page",
    "about_us", "title", "description", "klaviyo_installed_at", "klaviyo_active", "avg_price",
    "product_count", "employee_count", "estimated_sales_yearly", "estimated_page_views", "rank",
    "categories",
)

CATALOGUE_COLUMNS = (
    "store_id", "platform_domain", "merchant_name", "email", "klaviyo_installed_at",
    "klaviyo_active", "estimated_sales_yearly", "country_code", "categories", "last_updated_at",
)

_EPOCH_FLOOR = "0001-01-01 00:00:00"


def _iso_time(c):
    """ISO text, with or without fractional seconds and zone, as a UTC timestamp."""
    return F.try_to_timestamp(F.regexp_replace(F.col(c), "Z$", ""))


def latest_store_documents(store_docs: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Newest document per store name by ``last_updated_at``, with ``fields`` (default: all).

    Documents updated at the same time are told apart by domain, sales and
    merchant name (larger wins), then by a hash of the fields, so reruns pick the same one.

    ``max_by`` is a partial aggregate, so each task keeps only its newest
    version per store before the shuffle: the exchange carries one row per
    store and task, not every version.  Column pruning cannot see through
    the aggregated struct, so callers name the fields they need and the
    scan reads only those (plus the four ordering columns).
    """
    if fields is None:
        fields = [c for c in store_docs.columns if c != "name"]
    else:
        fields = [c for c in store_docs.columns if c != "name" and c in set(fields)]
    order = F.struct(F.coalesce(_iso_time("last_updated_at"), F.lit(_EPOCH_FLOOR).cast("timestamp")),
                     "platform_domain", "estimated_sales_yearly", "merchant_name", F.xxhash64(F.to_json(F.struct(*fields))))
    return (store_docs
            .groupBy("name")
            .agg(F.max_by(F.struct(*fields), order).alias("doc"))
            .select("name", "doc.*"))


# Document fields behind the catalogue columns that are not copied under their own name.
_SOURCES = {"store_id": (), "email": ("contact_info",), "klaviyo_installed_at": ("apps", "technologies"),
            "klaviyo_active": ("apps", "technologies")}


def _email_app(app: str) -> tuple[Column, Column]:
    """Install date and active flag of the email app that a store document names.

    Both come from the last app whose name plus token mentions ``app`` (ignoring
    case); failing that the last technology naming it gives the date and the flag
    is false; with neither both are NULL.
    """
    needle = app.lower()
    apps = F.filter("apps", lambda x: F.instr(F.lower(F.concat(F.coalesce(x["name"], F.lit("")),
                                                               F.coalesce(x["token"], F.lit("")))),
                                              needle) > 0)
    techs = F.filter("technologies",
                     lambda x: F.instr(F.lower(F.coalesce(x["name"], F.lit(""))), needle) > 0)
    last_app = F.try_element_at(apps, F.lit(-1))
    last_tech = F.try_element_at(techs, F.lit(-1))
    has_app = F.coalesce(F.size(apps), F.lit(0)) > 0
    has_tech = F.coalesce(F.size(techs), F.lit(0)) > 0
    return (F.when(has_app, last_app["installed_at"]).when(has_tech, last_tech["installed_at"]),
            F.when(has_app, F.coalesce(last_app["state"] == "active", F.lit(False))).when(has_tech, F.lit(False)))


def flatten_stores(store_docs: DataFrame, app: str = EMAIL_APP, columns: Sequence[str] | None = None) -> DataFrame:
    """The 25-column stores table: one current row per store id (or just ``columns`` of it).

    ``email`` is the first contact of type email; the install date and active
    flag are those of the email app ``app``.
    Naming ``columns`` keeps the other document fields out of the scan.
    """
    wanted = list(columns) if columns is not None else list(STORE_COLUMNS)
    unknown = set(wanted) - set(STORE_COLUMNS)
    if unknown:
        raise ValueError(f"not catalogue columns: {sorted(unknown)}")
    sources = {f for c in wanted for f in _SOURCES.get(c, (c,))}
    docs = latest_store_documents(store_docs, sorted(sources))
    emails = F.filter("contact_info", lambda x: x["type"] == "email")
    installed_at, active = _email_app(app)
    derived = {
        "store_id": F.col("name"),
        "email": F.try_element_at(emails, F.lit(1))["value"],
        "klaviyo_installed_at": installed_at,
        "klaviyo_active": active,
    }
    return docs.select(*[derived.get(c, F.col(c)).alias(c) for c in wanted])


def store_catalogue(store_docs: DataFrame) -> DataFrame:
    """The catalogue columns served to other jobs."""
    return flatten_stores(store_docs, columns=CATALOGUE_COLUMNS)


def store_funnel(stores: DataFrame, attempts: DataFrame, signups: DataFrame, emails: DataFrame,
                 analyses: DataFrame) -> DataFrame:
    """How far each store got: attempted, signed up, receiving mail, mail annotated.

    Facts of all four tables are counted by domain key, put under each other and
    added up once; only the totals, one row per domain, meet the stores.  A
    domain is a store's when their keys are equal, so ``mail.x.com`` is not ``x.com``.
    """
    none, no = F.lit(0).cast("long"), F.lit(False)

    def facts(rows: DataFrame, domain: str, **columns) -> DataFrame:
        found = {"attempts": none, "signed_up": no, "emails": none, "annotated": none, **columns}
        return rows.select(domain_key(domain).alias("_key"), *[c.alias(n) for n, c in found.items()])

    one = F.lit(1).cast("long")
    done = analyses.filter("processing_status = 'completed'").select("email_id").distinct().withColumn("_done", one)
    mail = (emails.select("email_id", domain_key("sender_domain").alias("_domain"))
            .filter("_domain != ''").distinct().join(done, "email_id", "left"))
    totals = (facts(attempts, "domain", attempts=one, signed_up=F.coalesce("success", no))
              .unionByName(facts(signups.select("brand_domain").distinct(), "brand_domain", signed_up=F.lit(True)))
              .unionByName(facts(mail, "_domain", emails=one, annotated=F.coalesce("_done", none)))
              .filter("_key != ''").groupBy("_key")
              .agg(F.sum("attempts").alias("attempts"), F.max("signed_up").alias("signed_up"),
                   F.sum("emails").alias("emails"), F.sum("annotated").alias("annotated")))
    joined = stores.withColumn("_key", domain_key("store_id")).join(totals, "_key", "left")
    count = {c: F.coalesce(c, none) for c in ("attempts", "emails", "annotated")}
    signed = F.coalesce("signed_up", no)
    stage = (F.when(count["annotated"] > 0, "annotated").when(count["emails"] > 0, "receiving").when(signed, "signed_up")
             .when(count["attempts"] > 0, "attempted").otherwise("catalogue"))
    return joined.select("store_id", revenue_band(F.col("estimated_sales_yearly")).alias("revenue_band"),
                         count["attempts"].alias("attempts"), signed.alias("signed_up"), count["emails"].alias("emails"),
                         count["annotated"].alias("annotated"), stage.alias("stage"))


def top_stores_by_sales(stores: DataFrame, k: int = 10000) -> DataFrame:
    """The ``k`` largest stores by yearly sales (cents), ties by store id; rank from 1.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own k
    best rows, so no full sort of the catalogue happens.
    """
    top = (stores.filter(F.col("estimated_sales_yearly").isNotNull())
           .select("store_id", "merchant_name", "estimated_sales_yearly")
           .orderBy(F.col("estimated_sales_yearly").desc(), F.col("store_id").asc())
           .limit(k))
    return bounded_row_number(top, [F.col("estimated_sales_yearly").desc(), F.col("store_id").asc()])


def uncovered_stores(stores: DataFrame, emails: DataFrame, attempts: DataFrame | None = None,
                     exclude: Iterable[str] = ()) -> DataFrame:
    """Catalogue stores nobody has signed up to yet (case-sensitive throughout).

    Distinct non-empty store ids without test, example or localhost; minus
    senders of any mail whose non-null subject lacks ``Confirm``; minus every
    attempted domain with its scheme removed (when ``attempts`` is given);
    minus ``exclude``.  Both subtractions are anti-joins on distinct keys.
    """
    ids = (stores.select("store_id")
           .filter(F.col("store_id").isNotNull() & (F.col("store_id") != ""))
           .filter(~contains_any(F.col("store_id"), rules.TEST_STORE_TERMS))
           .distinct())
    senders = (emails.filter(F.col("subject").isNotNull() & (F.instr("subject", "Confirm") == 0))
               .select(F.col("sender_domain").alias("store_id"))
               .filter(F.col("store_id").isNotNull()).distinct())
    ids = ids.join(senders, "store_id", "left_anti")
    if attempts is not None:
        tried = (attempts.select(without_scheme("domain").alias("store_id"))
                 .filter(F.col("store_id").isNotNull()).distinct())
        ids = ids.join(tried, "store_id", "left_anti")
    exclude = list(exclude)
    if exclude:
        ids = ids.filter(~F.col("store_id").isin(exclude))
    return ids


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen by a seeded hash of ``key``.

    Every key has the same chance; the same seed and input give the same
    sample.  Planned as a top-k over the hash, so no global sort.
    """
    score = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("_draw", score).orderBy("_draw", key).limit(n).drop("_draw")


def unknown_sender_counts(emails: DataFrame, stores: DataFrame) -> DataFrame:
    """Sender domains whose key matches no store's key, with their mail counts.

    Domains are counted first (a partial aggregate), so only one row per
    domain takes part in the anti-join; ``www.x`` and ``x`` stay separate.
    """
    counts = (emails
              .select(F.lower(F.trim("sender_domain")).alias("sender_domain"))
              .filter(F.col("sender_domain").isNotNull() & (F.col("sender_domain") != ""))
              .groupBy("sender_domain").agg(F.count(F.lit(1)).alias("emails"))
              .withColumn("_key", domain_key("sender_domain")))
    keys = (stores.select(domain_key("platform_domain").alias("_key"))
            .filter(F.col("_key").isNotNull()).distinct())
    return counts.join(keys, "_key", "left_anti").drop("_key")


def rank_unknown_senders(unknown: DataFrame) -> DataFrame:
    """Rank 1 for the most mail, ties by domain."""
    return global_row_number(unknown, [F.col("emails").desc(), F.col("sender_domain").asc()])


def unknown_sender_summary(unknown: DataFrame) -> DataFrame:
    """Domains, total, mean (1 place) and largest mail count of unknown senders."""
    return unknown.agg(
        F.count(F.lit(1)).alias("domains"),
        F.coalesce(F.sum("emails"), F.lit(0)).cast("long").alias("total_emails"),
        F.round(F.avg("emails"), 1).alias("avg_emails"),
        F.max("emails").cast("long").alias("max_emails"),
    )


def store_history(store_docs: DataFrame, app: str = EMAIL_APP) -> DataFrame:
    """Periods in which a store's platform, country, revenue band and email app stayed the same.

    Documents without a usable ``last_updated_at`` are left out.  Of documents
    of one store and time the one with the largest values counts, so copies
    shrink to one row before the shuffle.  A period ends where the next begins;
    the last one of a store has no end.
    """
    values = F.struct("platform", "country_code", revenue_band(F.col("estimated_sales_yearly")).alias("revenue_band"),
                      _email_app(app)[1].alias("klaviyo_active"))
    seen = (store_docs.select(F.col("name").alias("store_id"), _iso_time("last_updated_at").alias("valid_from"),
                              values.alias("_values"))
            .filter(F.col("valid_from").isNotNull())
            .groupBy("store_id", "valid_from").agg(F.max("_values").alias("_values")))
    in_order = Window.partitionBy("store_id").orderBy("valid_from")
    starts = seen.withColumn("_before", F.lag("_values").over(in_order)).filter(~F.col("_values").eqNullSafe(F.col("_before")))
    return (starts.withColumn("valid_to", F.lead("valid_from").over(in_order))
            .select("store_id", "valid_from", "valid_to", "_values.*"))


def attribute_unknown_senders(emails: DataFrame, stores: DataFrame) -> DataFrame:
    """The store that the largest number of an unknown sender's messages link to.

    A link leads to the store with the longest domain key that its host equals
    or lies under (the smallest id among stores with the same key).  Link hosts
    are read where the bodies are scanned, so no body is shuffled.  Messages of a
    sender with the same hosts, as the copies of a campaign have, become one
    counted row before anything is joined.
    """
    hosts = F.array_compact(F.transform(kept_hrefs(F.col("html_content")), url_host))
    messages = (emails.select(F.lower(F.trim("sender_domain")).alias("sender_domain"), "email_id",
                              F.array_sort(F.array_distinct(hosts)).alias("_hosts"))
                .filter("sender_domain != ''")
                .groupBy("sender_domain", "email_id").agg(F.collect_set("_hosts").alias("_hosts")))
    alike = (messages.groupBy("sender_domain", F.array_sort(F.array_distinct(F.flatten("_hosts"))).alias("_hosts"))
             .agg(F.count(F.lit(1)).alias("_n"))
             .join(unknown_sender_counts(emails, stores).select("sender_domain"), "sender_domain", "left_semi"))

    owners = (stores.select(domain_key("platform_domain").alias("_key"), "store_id").filter("_key != ''")
              .groupBy("_key").agg(F.min("store_id").alias("store_id")))
    leads = (alike.select(F.explode("_hosts").alias("_host")).distinct()
             .select("_host", F.explode(domain_suffixes(F.col("_host"))).alias("_key"))
             .join(owners, "_key")
             .groupBy("_host").agg(F.max_by("store_id", F.length("_key")).alias("store_id")))
    linked = (alike.select("sender_domain", "_hosts", "_n", F.explode("_hosts").alias("_host")).join(leads, "_host")
              .select("sender_domain", "_hosts", "_n", "store_id").distinct()
              .groupBy("sender_domain", "store_id").agg(F.sum("_n").alias("linked_emails")))
    best = linked.groupBy("sender_domain").agg(F.min(F.struct((-F.col("linked_emails")).alias("_order"), "store_id",
                                                              "linked_emails")).alias("_s"))
    return (best.join(alike.groupBy("sender_domain").agg(F.sum("_n").alias("emails")), "sender_domain")
            .select("sender_domain", "_s.store_id", "_s.linked_emails", "emails",
                    (F.col("_s.linked_emails") / F.col("emails")).alias("link_share")))
