"""The campaign mart and the campaign browser.

Model annotations (JSON text) are joined to the emails they describe and to
the store that sent them, giving one denormalised row per email id.  The
browser's page, detail, facets and stats are lazy plans over that mart, so
only the final page or row is ever collected.

Annotations are parsed once per row into a Variant and each attribute is
read with its JSON type checked, so one badly typed field (a tone given as
an array, a product count of ``"many"``) leaves the others intact.
"""

from __future__ import annotations

import json
import re
import sys
from functools import reduce
from typing import Iterable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from pyspark.sql.window import Window

from ..functions.ranking import global_row_number
from ..functions.text import or_empty
from . import classify

# The repair function travels to Python workers by value, so executors need
# no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STRING_FIELDS = ("flow_vs_campaign", "flow_type", "campaign_theme", "event_or_seasonality",
                 "discount_percent", "design_level", "emotional_tone")
BOOLEAN_FIELDS = ("unsubscribe_visible", "personalization_used", "social_proof_used")
NUMERIC_TYPES = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


# --- JSON annotations -------------------------------------------------------

def parse_stored_json(text: Column) -> Column:
    """The stored JSON text as a Variant, NULL when it does not parse.

    Text must end with its closing bracket, so a document followed by prose
    is rejected as a strict JSON reader would.
    """
    complete = text.rlike(r"[\]}]\s*$")
    return F.when(complete, F.try_parse_json(text))


def _typed(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def json_string(v: Column, path: str) -> Column:
    return F.when(_typed(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_number(v: Column, path: str) -> Column:
    kind = _typed(v, path)
    return F.when(kind.isin(*NUMERIC_TYPES) | kind.startswith("DECIMAL"), F.try_variant_get(v, path, "double"))


def json_integer(v: Column, path: str) -> Column:
    kind = _typed(v, path)
    return F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, path, "bigint"))


def json_boolean(v: Column, path: str) -> Column:
    return F.when(_typed(v, path) == "BOOLEAN", F.try_variant_get(v, path, "boolean"))


def annotation_fields(v: Column) -> list[Column]:
    """The twelve scalar attributes of an annotation, each NULL on its own when mistyped."""
    cols = [json_string(v, f"$.{name}").alias(name) for name in STRING_FIELDS]
    cols.append(json_number(v, "$.image_vs_text_ratio").alias("image_vs_text_ratio"))
    cols.append(json_integer(v, "$.num_products_featured").alias("num_products_featured"))
    cols += [json_boolean(v, f"$.{name}").alias(name) for name in BOOLEAN_FIELDS]
    return cols


def extract_campaign_attributes(analyses: DataFrame) -> DataFrame:
    """One row per analysis with the twelve annotation attributes (no repair)."""
    staged = analyses.select("email_id", parse_stored_json(F.col("gpt_analysis")).alias("_v"))
    return staged.select("email_id", *annotation_fields(F.col("_v")))


def explode_content_blocks(analyses: DataFrame) -> DataFrame:
    """One row per visual content block of every annotation, with its position from 0."""
    v = parse_stored_json(F.col("gpt_analysis"))
    blocks = F.try_variant_get(v, "$.visual_content", "array<variant>")
    exploded = analyses.select("email_id", F.posexplode(blocks).alias("position", "_b"))
    b = F.col("_b")
    return exploded.select(
        "email_id", F.col("position").cast("int"),
        json_integer(b, "$.block_index").alias("block_index"),
        *[json_string(b, f"$.{k}").alias(k) for k in ("role", "style", "desc", "copy", "cta")],
        json_boolean(b, "$.has_image").alias("has_image"),
        json_boolean(b, "$.has_button").alias("has_button"),
        json_integer(b, "$.columns").alias("columns"),
    )


def profile_json_keys(analyses: DataFrame, keywords: Sequence[str] = ("discount", "design", "product"),
                      max_depth: int | None = None) -> DataFrame:
    """Key paths of annotation documents whose last key holds a keyword, with document counts.

    Objects are descended into, and of an array only its first element when
    that is an object (written ``[0]``).  Each level is one explode, so the
    work grows with the documents, not with a driver-side walk.  Levels are
    added until no document has a deeper object (or ``max_depth`` levels,
    when given); the check is one small job per level.
    """
    level = (analyses.select(parse_stored_json(F.col("gpt_analysis")).alias("_v"))
             .filter(F.col("_v").isNotNull())
             .select(F.lit("").alias("_prefix"), F.col("_v")))
    found = None
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        entries = level.select("_prefix", F.explode(F.try_variant_get("_v", "$", "map<string,variant>"))
                               .alias("_key", "_value"))
        entries = entries.withColumn(
            "path", F.when(F.col("_prefix") == "", F.col("_key"))
            .otherwise(F.concat(F.col("_prefix"), F.lit("."), F.col("_key"))))
        hit = F.lower("_key")
        keep = entries.filter(
            F.lit(False) if not keywords else
            F.exists(F.array(*[F.lit(k.lower()) for k in keywords]), lambda k: F.instr(hit, k) > 0))
        found = keep.select("path") if found is None else found.unionByName(keep.select("path"))
        kind = F.schema_of_variant(F.col("_value"))
        first = F.try_variant_get("_value", "$[0]", "variant")
        level = (entries.filter(kind.startswith("OBJECT") | (kind.startswith("ARRAY")
                                                              & F.schema_of_variant(first).startswith("OBJECT")))
                 .select(F.when(kind.startswith("OBJECT"), F.col("path"))
                         .otherwise(F.concat(F.col("path"), F.lit("[0]"))).alias("_prefix"),
                         F.when(kind.startswith("OBJECT"), F.col("_value")).otherwise(first).alias("_v")))
        if level.isEmpty():
            break
    return found.groupBy("path").agg(F.count(F.lit(1)).alias("documents"))


_FENCE_OPEN = re.compile(r"^```(?:json)?")
_FENCE_CLOSE = re.compile(r"```$")
_TRAILING_COMMA = re.compile(r",(\s*[}\]])")


def _close_open_text(text: str) -> str:
    """Close an unterminated string, then every bracket still open, innermost first."""
    escaped = False
    quotes = 0
    for ch in text:
        if escaped:
            escaped = False
        elif ch == "\\":
            escaped = True
        elif ch == '"':
            quotes += 1
    if quotes % 2:
        text += '"'
    stack: list[str] = []
    in_string = escaped = False
    for ch in text:
        if in_string:
            if escaped:
                escaped = False
            elif ch == "\\":
                escaped = True
            elif ch == '"':
                in_string = False
        elif ch == '"':
            in_string = True
        elif ch in "{[":
            stack.append("}" if ch == "{" else "]")
        elif ch in "}]" and stack:
            stack.pop()
    return text + "".join(reversed(stack))


def _compact(value) -> str:
    """JSON text without spaces; half of a cut emoji escape becomes a question mark."""
    text = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return text.encode("utf-8", "replace").decode("utf-8")


def repair_one(text):
    """(parse_status, annotation) for one model response; see ``repair_annotations``."""
    if text is None:
        return "missing", None
    try:
        value = json.loads(text)
        if isinstance(value, dict):
            return "ok", _compact(value)
    except (ValueError, RecursionError):
        pass
    fixed = _FENCE_CLOSE.sub("", _FENCE_OPEN.sub("", text.strip())).strip()
    fixed = _close_open_text(_TRAILING_COMMA.sub(r"\1", fixed))
    try:
        value = json.loads(fixed)
        return ("repaired", _compact(value)) if isinstance(value, dict) else ("failed", None)
    except (ValueError, RecursionError):
        return "failed", None


@pandas_udf(T.StructType([T.StructField("parse_status", T.StringType()),
                          T.StructField("annotation", T.StringType())]))
def _repair_batch(texts: pd.Series) -> pd.DataFrame:
    pairs = [repair_one(None if t is None or (isinstance(t, float) and pd.isna(t)) else t) for t in texts]
    return pd.DataFrame(pairs, columns=["parse_status", "annotation"])


def repair_annotations(analyses: DataFrame) -> DataFrame:
    """Recover annotations from loose model output, with how each was parsed.

    ``ok`` when the text is a JSON object as is; otherwise a code fence and
    trailing commas are removed, an unterminated string is closed and open
    brackets are closed in nesting order: ``repaired`` if that parses,
    ``failed`` if not; ``missing`` for NULL text.  The repair scans
    characters, which no built-in expression does, so it runs as an
    Arrow-batched pandas function over the one text column.
    """
    return (analyses.select("email_id", _repair_batch(F.col("gpt_analysis")).alias("_r"))
            .select("email_id", "_r.parse_status", "_r.annotation"))


# --- the mart ---------------------------------------------------------------

def latest_analyses(analyses: DataFrame) -> DataFrame:
    """Per email id, the annotation with a screenshot and the latest analysis time
    (ties: larger screenshot URL, then a present annotation, then the larger text,
    so reruns pick the same row)."""
    order = F.struct(F.col("analysis_timestamp").isNotNull(), "analysis_timestamp", "screenshot_url",
                     F.col("gpt_analysis").isNotNull(), "gpt_analysis")
    return (analyses.filter(F.col("screenshot_url").isNotNull())
            .groupBy("email_id")
            .agg(F.max_by(F.struct("screenshot_url", "gpt_analysis"), order).alias("_a"))
            .select("email_id", "_a.screenshot_url", "_a.gpt_analysis"))


def domain_store_map(domains: DataFrame, stores: DataFrame) -> DataFrame:
    """One store per sender domain: lower(store_id) equal to the domain (preferred), to the
    domain without a leading ``www.``, or to ``www.`` plus it; then the lowest store id.

    Built over distinct domains only, as an equi-join on exploded candidate keys.
    """
    d = F.col("sender_domain")
    candidates = F.array(
        F.struct(d.alias("key"), F.lit(1).alias("pref")),
        F.struct(F.regexp_replace(d, r"^www\.", "").alias("key"), F.lit(2).alias("pref")),
        F.struct(F.concat(F.lit("www."), d).alias("key"), F.lit(3).alias("pref")))
    keyed = (domains.select("sender_domain").filter(d.isNotNull()).distinct()
             .select("sender_domain", F.inline(candidates)))
    ids = stores.select(F.lower("store_id").alias("key"), "store_id").filter(F.col("key").isNotNull())
    return (keyed.join(ids, "key")
            .groupBy("sender_domain")
            .agg(F.min(F.struct("pref", "store_id")).alias("_m"))
            .select("sender_domain", F.col("_m.store_id").alias("store_id")))


def newest_campaign(analyses: DataFrame, emails: DataFrame) -> str | None:
    """The id of the campaign received last, found from ids and dates alone."""
    shown = analyses.filter(F.col("screenshot_url").isNotNull()).select("email_id").distinct()
    latest = F.max(F.struct("processed_at", "sender_email", "sender_domain", "subject", "date_received")).alias("_e")
    dated = emails.join(shown, "email_id", "left_semi").groupBy("email_id").agg(latest)
    row = (shown.join(dated, "email_id", "left").orderBy(F.col("_e.date_received").desc_nulls_last(), "email_id")
           .select("email_id").first())
    return row and row.email_id


def build_campaign_mart(analyses: DataFrame, emails: DataFrame, stores: DataFrame, as_of) -> DataFrame:
    """One campaign row per annotated email id.

    Emails are narrowed to the header columns and reduced to the latest row
    per id; stores are resolved once per distinct domain and joined to those
    headers.  Annotations, the wide part, are joined last and by ``email_id``,
    by which they are grouped already.
    """
    chosen = latest_analyses(analyses)
    headers = (emails.select("email_id", "sender_email", "sender_domain", "subject", "date_received",
                             "processed_at")
               .join(chosen.select("email_id"), "email_id", "left_semi"))
    # Latest row per id; rows exported at the same time are told apart by their values
    # (a present value wins over NULL), so reruns pick the same one.
    latest_mail = (headers.groupBy("email_id")
                   .agg(F.max(F.struct("processed_at", "sender_email", "sender_domain", "subject",
                                       "date_received")).alias("_e"))
                   .select("email_id", "_e.sender_email", "_e.sender_domain", "_e.subject", "_e.date_received"))
    store_cols = stores.select("store_id", "merchant_name",
                               F.col("estimated_sales_yearly").alias("estimated_revenue"))
    owners = domain_store_map(latest_mail, stores).join(store_cols, "store_id", "left")
    joined = chosen.join(latest_mail.join(owners, "sender_domain", "left"), "email_id", "left")
    v = parse_stored_json(F.col("gpt_analysis"))
    stamp = F.lit(as_of).cast("timestamp")
    return joined.select(
        "email_id", "sender_email", "sender_domain", "subject", "date_received", "screenshot_url",
        F.coalesce("merchant_name", "sender_domain").alias("brand"), "store_id", "estimated_revenue",
        *annotation_fields(v), "gpt_analysis",
        stamp.alias("created_at"), stamp.alias("updated_at"))


MART_COLUMNS = ("email_id", "sender_email", "sender_domain", "subject", "date_received", "screenshot_url",
                "brand", "store_id", "estimated_revenue", "campaign_theme", "design_level",
                "emotional_tone", "image_vs_text_ratio", "num_products_featured", "personalization_used",
                "gpt_analysis")


def upsert(target: DataFrame, source: DataFrame, key: str, as_of,
           created: str = "created_at", updated: str = "updated_at") -> DataFrame:
    """The next snapshot of ``target`` after upserting ``source`` by ``key``.

    A source row replaces every data column of its key, NULLs included;
    ``created`` is kept from the target and ``updated`` set to ``as_of``.
    Target keys missing from the source are kept; nothing is deleted.  A
    presence flag, not ``coalesce``, decides which side wins, so a NULL in
    the source does overwrite a filled value.
    """
    data = [c for c in source.columns if c not in (key, created, updated)]
    s = source.select(key, *data).withColumn("_in_source", F.lit(True)).alias("s")
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    merged = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    from_source = F.col("s._in_source").isNotNull()
    stamp = F.lit(as_of).cast("timestamp")
    cols = [F.coalesce(F.col(f"s.{key}"), F.col(f"t.{key}")).alias(key)]
    cols += [F.when(from_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in data]
    cols.append(F.when(F.col("t._in_target").isNotNull(), F.col(f"t.{created}")).otherwise(stamp).alias(created))
    cols.append(F.when(from_source, stamp).otherwise(F.col(f"t.{updated}")).alias(updated))
    return merged.select(*cols)


# --- the browser ------------------------------------------------------------

def _blank(c: Column) -> Column:
    return c.isNull() | (c.cast("string") == "")


def revenue_label(cents: Column) -> Column:
    """``$1.2M``, ``$35K`` or whole dollars, from cents, rounded half up in exact integer arithmetic."""
    c = cents.cast("long")
    tenths_of_millions = F.floor((c + F.lit(5_000_000)) / F.lit(10_000_000)).cast("long")
    thousands = F.floor((c + F.lit(50_000)) / F.lit(100_000)).cast("long")
    dollars = F.floor((c + F.lit(50)) / F.lit(100)).cast("long")
    millions = F.concat(F.lit("$"), F.floor(tenths_of_millions / 10).cast("long").cast("string"), F.lit("."),
                        (tenths_of_millions % 10).cast("string"), F.lit("M"))
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c >= 100_000_000, millions)
            .when(c >= 100_000, F.concat(F.lit("$"), thousands.cast("string"), F.lit("K")))
            .otherwise(F.concat(F.lit("$"), dollars.cast("string"))))


def stated_discount(text: Column) -> Column:
    """The whole number that a discount text starts with (``20% off`` gives 20), else NULL."""
    lead = F.regexp_extract(or_empty(text), r"^(\d+)", 1)
    return F.when(lead != "", F.try_to_number(lead, F.lit("9" * 18)).cast("long"))


def present_campaigns(mart: DataFrame) -> DataFrame:
    """Display defaults and labels for the browser."""
    def default(name, value):
        return F.when(_blank(F.col(name)), value).otherwise(F.col(name)).alias(name)
    brand = F.when(~_blank(F.col("brand")), F.col("brand")).when(~_blank(F.col("sender_domain")),
                                                                   F.col("sender_domain")).otherwise("Unknown")
    discount_text = F.col("discount_percent") if "discount_percent" in mart.columns else F.lit(None)
    return mart.select(
        "email_id", brand.alias("brand"), default("subject", F.lit("No Subject")),
        F.coalesce("date_received", F.lit("2024-01-01 00:00:00").cast("timestamp")).alias("date_received"),
        default("campaign_theme", F.lit("general")), default("design_level", F.lit("Unknown")),
        default("emotional_tone", F.lit("neutral")), default("flow_vs_campaign", F.lit("campaign")),
        "image_vs_text_ratio",
        F.coalesce("num_products_featured", F.lit(0)).cast("long").alias("num_products_featured"),
        stated_discount(discount_text).alias("discount"),
        revenue_label(F.col("estimated_revenue")).alias("revenue_label"))


RANGES = {"7d": "7 DAYS", "30d": "30 DAYS", "3m": "3 MONTHS", "6m": "6 MONTHS", "1y": "1 YEAR"}


def date_floor(date_range: str | None, as_of) -> Column | None:
    """Lower bound of a date-range label; None for ``all`` or an unknown label."""
    now = F.lit(as_of).cast("timestamp")
    if date_range in RANGES:
        return now - F.expr(f"INTERVAL {RANGES[date_range]}")
    if date_range == "this year":
        return F.make_timestamp(F.year(now), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return None


def filter_campaigns(mart: DataFrame, brand: str | None = None, theme: str | None = None,
                     level: str | None = None) -> DataFrame:
    """ANDed browser filters; ``All ...`` or None disables one."""
    rows = mart.filter(F.col("screenshot_url").isNotNull())
    if brand and brand != "All Brands":
        b = brand.lower()
        rows = rows.filter((F.lower("brand") == b) | (F.lower("sender_domain") == b))
    if theme and theme != "All Themes":
        rows = rows.filter(F.col("campaign_theme") == theme)
    if level and level != "All Levels":
        rows = rows.filter(F.col("design_level") == level)
    return rows


def search_campaigns(mart: DataFrame, text: str | None) -> DataFrame:
    """Every word in subject + brand + domain, or the whole text in subject, brand, domain or theme."""
    if not text or not text.strip():
        return mart
    words = [w.lower() for w in text.split()]
    joined = F.lower(F.concat_ws(" ", or_empty("subject"), or_empty("brand"), or_empty("sender_domain")))
    every = None
    for w in words:
        cond = F.instr(joined, w) > 0
        every = cond if every is None else every & cond
    whole = text.lower()
    anywhere = None
    for name in ("subject", "brand", "sender_domain", "campaign_theme"):
        cond = F.instr(F.lower(or_empty(name)), whole) > 0
        anywhere = cond if anywhere is None else anywhere | cond
    return mart.filter(every | anywhere)


def campaign_page(mart: DataFrame, as_of, brand: str | None = None, theme: str | None = None,
                  level: str | None = None, search: str | None = None, date_range: str | None = "all",
                  limit: int = 50, offset: int = 0) -> DataFrame:
    """One page of the browser: filters, search, newest row per (brand, subject), newest first."""
    rows = search_campaigns(filter_campaigns(mart, brand, theme, level), search)
    floor = date_floor(date_range, as_of)
    if floor is not None:
        rows = rows.filter(F.col("date_received") >= floor)
    newest = Window.partitionBy("brand", "subject").orderBy(F.col("date_received").desc_nulls_last(),
                                                            F.col("email_id"))
    rows = rows.withColumn("_n", F.row_number().over(newest)).filter(F.col("_n") == 1)
    page = (rows.orderBy(F.col("date_received").desc_nulls_last(), F.col("email_id"))
            .offset(offset).limit(limit))
    return page.select("email_id", "brand", "subject", "date_received", "campaign_theme", "design_level",
                       "screenshot_url")


def warehouse_search(mart: DataFrame, as_of, search: str | None = None, brand: str | None = None, theme: str | None = None,
                     level: str | None = None, date_range: str | None = None) -> DataFrame:
    """Every campaign that fits all given filters, which ignore case and never match NULL.

    ``search`` is looked for in domain, subject, brand, store id and theme, where ``%``
    stands for any text and ``_`` for any character.  ``All ...`` switches a filter off.
    """
    rows = mart
    if search:
        pattern = f"%{search}%"
        fields = ("sender_domain", "subject", "brand", "store_id", "campaign_theme")
        rows = rows.filter(reduce(Column.__or__, (F.coalesce(F.ilike(c, F.lit(pattern)), F.lit(False)) for c in fields)))
    for value, every, fields in ((brand, "All Brands", ("sender_domain", "brand", "store_id")),
                                 (theme, "All Themes", ("campaign_theme",)), (level, "All Levels", ("design_level",))):
        if value and value != every:
            rows = rows.filter(reduce(Column.__or__, (F.coalesce(F.lower(c) == value.lower(), F.lit(False)) for c in fields)))
    now, received = F.lit(as_of).cast("timestamp"), F.col("date_received")
    if date_range in ("Last 7 days", "Last 30 days"):
        rows = rows.filter(received >= now - F.expr(f"INTERVAL {date_range.split()[1]} DAYS"))
    elif date_range == "This Year":
        rows = rows.filter(F.year(received) == F.year(now))
    return rows.select("email_id", "brand", "store_id", "sender_domain", "subject", "date_received", "campaign_theme",
                       "design_level", "screenshot_url")


def campaign_detail(picked: DataFrame, stores: DataFrame) -> DataFrame:
    """Campaign rows with their store's description and location."""
    detail = stores.select(
        "store_id", "merchant_name",
        F.when(_blank(F.col("description")), F.col("about_us")).otherwise(F.col("description")).alias("description"),
        F.when(_blank(F.col("location")),
               F.when(F.concat_ws(", ", "state", "country_code") != "", F.concat_ws(", ", "state", "country_code")))
        .otherwise(F.col("location")).alias("location"),
        F.col("estimated_sales_yearly"))
    return (picked.join(detail, "store_id", "left")
            .select("email_id", "brand", "subject", "store_id", "merchant_name", "description", "location",
                    "estimated_sales_yearly"))


def campaign_facets(mart: DataFrame) -> DataFrame:
    """Filter choices: each facet's ``All ...`` entry at 0, then distinct values in code-point order."""
    spark = mart.sparkSession
    choices = F.array(*(F.struct(F.lit(facet).alias("facet"), F.col(column).alias("value"))
                        for facet, column in (("brand", "brand"), ("theme", "campaign_theme"), ("level", "design_level"))))
    values = mart.select(F.inline(choices)).filter("value != ''").distinct()
    ranked = global_row_number(values, [F.col("facet"), F.col("value")], "_g")
    firsts = ranked.groupBy("facet").agg(F.min("_g").alias("_start"))
    positioned = (ranked.join(F.broadcast(firsts), "facet")
                  .select("facet", (F.col("_g") - F.col("_start") + 1).cast("int").alias("position"), "value"))
    heads = spark.createDataFrame([("brand", 0, "All Brands"), ("theme", 0, "All Themes"),
                                   ("level", 0, "All Levels")], "facet string, position int, value string")
    return heads.unionByName(positioned)


def campaign_stats(mart: DataFrame) -> DataFrame:
    """Campaigns, brands, themes, mean products, personalised count and stores."""
    return mart.agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.countDistinct("brand").alias("brands"),
        F.countDistinct("campaign_theme").alias("themes"),
        F.avg("num_products_featured").alias("avg_products"),
        F.count_if(F.col("personalization_used")).alias("personalized"),
        F.countDistinct("store_id").alias("stores"))


def effective_campaigns(legacy: DataFrame, min_score: int = 7) -> DataFrame:
    """Legacy annotations scoring at least ``min_score``; a NULL or 0 score is recovered
    from the stored response text."""
    recovered = F.regexp_extract(or_empty("gpt_analysis"), r'"design_quality_score":\s*(\d+)', 1)
    stored = F.col("design_quality_score")
    score = (F.when(stored.isNull() | (stored == 0),
                    F.coalesce(F.when(recovered != "", recovered.cast("long")), F.lit(0).cast("long")))
             .otherwise(stored)).cast("long")
    return (legacy.select("email_id", "brand_name", score.alias("score"))
            .filter(F.col("score") >= min_score))


def campaign_calendar(mart: DataFrame, stores: DataFrame) -> DataFrame:
    """Campaigns, brands and discounts per week, store category and theme, with totals.

    NULL as category or theme stands for all of them.  A campaign counts in every
    category of its store and once in the total.  Campaigns are first counted per
    week, store, theme and sender; only these counts are repeated for each
    category and total.
    """
    theme = F.when(_blank(F.col("campaign_theme")), "general").otherwise(F.col("campaign_theme"))
    discount = stated_discount(F.col("discount_percent"))
    counts = (mart.filter(F.col("date_received").isNotNull())
              .groupBy(F.to_date(F.date_trunc("week", "date_received")).alias("week"), "store_id",
                       theme.alias("_theme"), "sender_domain")
              .agg(F.count(F.lit(1)).alias("_n"), F.sum(discount).alias("_discount"), F.count(discount).alias("_discounts")))
    named = F.array_distinct(F.filter("categories", lambda c: c.isNotNull() & (c != "")))
    categories = F.when(F.size(named) > 0, named).otherwise(F.array(F.lit("Uncategorised")))
    everything = F.lit(None).cast("string")
    rows = (counts.join(stores.select("store_id", "categories"), "store_id", "left")
            .withColumn("category", F.explode(F.array_append(categories, everything)))
            .withColumn("campaign_theme", F.explode(F.array("_theme", everything))))
    cells = rows.groupBy("week", "category", "campaign_theme").agg(
        F.sum("_n").alias("campaigns"), F.countDistinct("sender_domain").alias("brands"),
        F.try_divide(F.sum("_discount"), F.sum("_discounts")).alias("avg_discount"))
    all_themes = F.max(F.when(F.col("campaign_theme").isNull(), F.col("campaigns"))).over(Window.partitionBy("week", "category"))
    return cells.withColumn("theme_share", F.col("campaigns") / all_themes)
