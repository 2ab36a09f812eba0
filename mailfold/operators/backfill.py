"""Backfill: older exports and saved results lifted into the current tables.

Three loaders bring data kept outside the tables up to their schemas:

* ``upgrade_legacy_emails``: header-only mail exports become ``emails`` rows
  (bodies, flags, score and size stay NULL rather than being invented);
* ``conform_attempts``: signup-attempt records from JSON dumps, in the short
  (4-column) or long (9-column) form, become ``attempts`` rows;
* ``flatten_legacy_analyses``: saved annotation results (one element of a
  result document's ``emails`` array per row) become ``legacy_analyses`` rows.

Each is one projection over its input, with no shuffle.  Nested values are
read through a Variant, so a missing, NULL or mistyped field fails alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.domains import display_brand
from ..functions.text import strip
from ..sources.messages import email_id

# Columns of the attempts table, in order; the short dump form has only the first four.
ATTEMPT_COLUMNS = (
    ("domain", "string"), ("success", "boolean"), ("email_used", "string"), ("signup_timestamp", "timestamp"),
    ("error_message", "string"), ("batch_id", "string"), ("industry", "string"), ("country", "string"),
    ("employee_count", "long"), ("form_type", "string"), ("response_status", "long"), ("redirect_url", "string"),
    ("session_id", "string"), ("retry_count", "long"), ("processing_time_seconds", "double"),
)

# Text that attempt dumps write for a missing value.
MISSING_TEXT = ("", "None", "nan")

# Model name recorded on backfilled annotation rows.
LEGACY_MODEL = "gpt-4-vision-preview"

# Legacy annotation fields read from the model's answer: (column, type, default when the key is absent).
LEGACY_ANSWER_FIELDS = (
    ("brand_name", "string", ""), ("industry", "string", ""), ("email_flow_type", "string", ""),
    ("campaign_type", "string", ""), ("target_audience", "string", ""),
    ("design_quality_score", "long", 0), ("professional_score", "long", 0), ("design_complexity", "long", 0),
    ("visual_hierarchy_strength", "long", 0), ("layout_type", "string", ""), ("color_scheme", "string", ""),
    ("colors_used", "string", ""), ("typography_style", "string", ""), ("padding_density", "string", ""),
    ("is_mobile_optimized", "boolean", False), ("main_offer", "string", ""), ("discount_percent", "string", ""),
    ("urgency_tactics", "string", ""), ("free_shipping_mentioned", "boolean", False),
    ("products_mentioned", "string", ""), ("product_categories", "string", ""),
    ("num_products_featured", "long", 0), ("price_range_shown", "string", ""), ("cta_count", "long", 0),
    ("engagement_likelihood", "string", ""), ("conversion_potential", "string", ""),
    ("social_proof_used", "boolean", False), ("personalization_used", "string", ""),
    ("trust_badges_present", "boolean", False),
)


def parse_date_header(raw: Column) -> Column:
    """A Date header as a UTC timestamp: RFC 2822 (weekday, zone comment optional), else ISO; NULL if neither."""
    s = F.regexp_replace(strip(raw), r"\s*\([^)]*\)\s*$", "")
    s = F.regexp_replace(s, r"^[A-Za-z]{3},\s*", "")
    return F.coalesce(
        F.try_to_timestamp(s, F.lit("d MMM yyyy HH:mm:ss Z")),
        F.try_to_timestamp(s, F.lit("d MMM yyyy HH:mm:ss z")),
        F.try_to_timestamp(s, F.lit("d MMM yyyy HH:mm Z")),
        F.try_to_timestamp(s))


def upgrade_legacy_emails(headers: DataFrame, as_of) -> DataFrame:
    """Header-only exports as ``emails`` rows, status ``enhanced_from_existing``.

    ``headers`` carries mailbox_email, sender_email, sender_domain, subject
    and date_received (the raw Date header), optionally has_unsubscribe and
    message_id.  The id is the MD5 of ``mailbox:sender:subject:raw date``,
    the brand the display brand of the domain, the display name the
    address's local part.  Bodies, score and size are NULL: the export
    never had them.
    """
    def optional(name: str, dtype: str) -> Column:
        return F.col(name).cast(dtype) if name in headers.columns else F.lit(None).cast(dtype)

    raw_date = F.col("date_received").cast("string")
    ident = email_id(F.col("mailbox_email"), F.col("sender_email"), F.col("subject"), raw_date)
    return headers.select(
        ident.alias("email_id"), F.lit(as_of).cast("timestamp").alias("processed_at"), "mailbox_email",
        "sender_email", "sender_domain",
        F.substring_index("sender_email", "@", 1).alias("sender_display_name"), "subject",
        parse_date_header(raw_date).alias("date_received"), raw_date.alias("date_sent"),
        F.lit(None).cast("string").alias("text_content"), F.lit(None).cast("string").alias("html_content"),
        F.coalesce(optional("has_unsubscribe", "boolean"), F.lit(False)).alias("has_unsubscribe"),
        F.lit(None).cast("boolean").alias("has_attachments"), F.lit(None).cast("string").alias("content_type"),
        F.coalesce(optional("message_id", "string"),
                   F.concat(F.lit("<"), ident, F.lit("@"), F.coalesce("sender_domain", F.lit("")), F.lit(">")))
        .alias("message_id"),
        F.lit(None).cast("string").alias("reply_to"), F.lit(None).cast("long").alias("marketing_score"),
        F.lit(None).cast("long").alias("email_size_bytes"), F.lit(None).cast("boolean").alias("is_multipart"),
        display_brand(F.col("sender_domain")).alias("brand_name"),
        F.lit("enhanced_from_existing").alias("processing_status"))


def _text_or_null(c: Column) -> Column:
    return F.when(~c.isin(*MISSING_TEXT), c)


def conform_attempts(records: DataFrame, as_of) -> DataFrame:
    """Attempt records in the attempts table's columns and types.

    Missing columns are NULL; ``''``, ``'None'`` and ``'nan'`` text is NULL;
    ``success`` is true only for a true value (NULL, ``false`` and junk are
    false); a missing or unparsable time becomes ``as_of``; rows without a
    domain are dropped.
    """
    cols = []
    for name, dtype in ATTEMPT_COLUMNS:
        if name not in records.columns:
            cols.append(F.lit(None).cast(dtype).alias(name))
            continue
        value = F.col(name)
        if name == "success":
            cols.append(F.coalesce(value.cast("string").try_cast("boolean"), F.lit(False)).alias(name))
        elif name == "signup_timestamp":
            parsed = F.try_to_timestamp(value.cast("string"))
            cols.append(F.coalesce(parsed, F.lit(as_of).cast("timestamp")).alias(name))
        elif dtype == "string":
            cols.append(_text_or_null(value.cast("string")).alias(name))
        else:
            cols.append(_text_or_null(value.cast("string")).try_cast(dtype).alias(name))
    return records.select(*cols).filter(F.col("domain").isNotNull())


def _answer_field(doc: Column, name: str, dtype: str, default) -> Column:
    """The field's value; ``default`` when the key is absent; NULL when it is present but null."""
    raw = F.try_variant_get(doc, f"$.{name}", "variant")
    return (F.when(raw.isNull(), F.lit(default).cast(dtype))
            .when(F.is_variant_null(raw), F.lit(None).cast(dtype))
            .otherwise(F.try_variant_get(doc, f"$.{name}", dtype)))


def flatten_legacy_analyses(results: DataFrame, as_of) -> DataFrame:
    """Saved annotation results as ``legacy_analyses`` rows.

    ``results`` has one saved result per row: either its JSON text in
    ``item`` (``read_envelope_items(..., "emails")``, which keeps null and
    missing keys apart), or columns ``email_data`` and ``gpt_analysis``
    (objects or JSON text) and ``screenshot_path`` (``read_envelopes``).  The id is the first
    100 characters of ``sender_subject``; ``unsubscribe_visible`` comes from
    the message's own flag, not the model.
    """
    saved = F.try_parse_json(F.col("item")) if "item" in results.columns else None

    def as_variant(name: str) -> Column:
        if saved is not None:
            return F.try_variant_get(saved, f"$.{name}", "variant")
        if name not in results.columns:
            return F.lit(None).cast("variant")
        c = F.col(name)
        text = c if dict(results.dtypes)[name] == "string" else F.to_json(c)
        return F.try_parse_json(text)

    email, answer = as_variant("email_data"), as_variant("gpt_analysis")

    def mail(name: str, dtype: str, default) -> Column:
        return _answer_field(email, name, dtype, default)

    ratio = F.try_variant_get(answer, "$.image_vs_text_ratio", "double")
    if saved is not None:
        shot = F.try_variant_get(saved, "$.screenshot_path", "string")
    elif "screenshot_path" in results.columns:
        shot = F.col("screenshot_path")
    else:
        shot = F.lit(None).cast("string")
    sender, subject = mail("sender_email", "string", ""), mail("subject", "string", "")
    return results.select(
        F.substring(F.concat(F.coalesce(sender, F.lit("None")), F.lit("_"), F.coalesce(subject, F.lit("None"))),
                    1, 100).alias("email_id"),
        mail("mailbox_name", "string", "").alias("mailbox_name"), sender.alias("sender_email"),
        mail("sender_domain", "string", "").alias("sender_domain"), subject.alias("subject"),
        mail("date_received", "string", "").alias("received_date"),
        F.lit(as_of).cast("timestamp").alias("processing_timestamp"),
        *[_answer_field(answer, name, dtype, default).alias(name) for name, dtype, default in LEGACY_ANSWER_FIELDS
          if name not in ("num_products_featured",)],
        F.coalesce(F.when(ratio != 0, ratio), F.lit(0.0)).alias("image_vs_text_ratio"),
        _answer_field(answer, "num_products_featured", "long", 0).alias("num_products_featured"),
        mail("has_unsubscribe", "boolean", False).alias("unsubscribe_visible"),
        mail("marketing_score", "long", 0).alias("marketing_score"),
        F.coalesce(shot, F.lit("")).alias("screenshot_path"),
        F.coalesce(F.to_json(answer), F.lit("{}")).alias("gpt_analysis"),
        F.lit(LEGACY_MODEL).alias("model_used"),
        F.to_json(email).alias("raw_email_data_json"))
