"""Stored store pages: signup-form evidence and candidate email inputs.

Pages are read as stored HTML; forms injected by scripts at run time are
not visible here.  Tags are found with regular expressions inside Spark, one
narrow stage per page table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import contains_any, or_empty

INPUT_TAG = r"(?i)<input\b[^>]*>"
FORM_BLOCK = r"(?is)<form\b([^>]*)>(.*?)(?:</form\s*>|$)"


def _attr(tag: Column, name: str) -> Column:
    """Value of attribute ``name`` of a tag (quoted or bare), NULL when absent."""
    value = F.regexp_extract(tag, rf"""(?i)(?<=[\s"'/]){name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", 0)
    cleaned = F.regexp_replace(F.regexp_replace(value, rf"""(?i)^{name}\s*=\s*""", ""), r"""^["']|["']$""", "")
    return F.when(value != "", cleaned)


def _is_email_input(tag: Column) -> Column:
    typ = F.lower(_attr(tag, "type"))
    named = F.lower(F.concat_ws(" ", _attr(tag, "name"), _attr(tag, "id"), _attr(tag, "placeholder")))
    return F.coalesce(typ == "email", F.lit(False)) | (F.instr(named, "email") > 0)


def page_signals(pages: DataFrame) -> DataFrame:
    """Form, input and button counts, platforms, captcha and wording flags per page."""
    html = or_empty("html")
    low = F.lower(html)
    inputs = F.regexp_extract_all(html, F.lit(INPUT_TAG), 0)
    typ = lambda t: F.lower(F.coalesce(_attr(t, "type"), F.lit("")))
    email_inputs = F.size(F.filter(inputs, _is_email_input))
    text_inputs = F.size(F.filter(inputs, lambda t: typ(t) == "text"))
    submits = F.size(F.filter(inputs, lambda t: typ(t) == "submit"))
    platforms = F.array_sort(F.filter(F.array(*[F.lit(p) for p in rules.PLATFORM_NAMES]),
                                      lambda p: F.instr(low, p) > 0))
    return pages.select(
        "domain", "url",
        F.regexp_count(html, F.lit(r"(?i)<form\b")).cast("long").alias("forms"),
        email_inputs.cast("long").alias("email_inputs"),
        text_inputs.cast("long").alias("text_inputs"),
        (F.regexp_count(html, F.lit(r"(?i)<button\b")) + submits).cast("long").alias("buttons"),
        platforms.alias("platforms"),
        (F.instr(html, "captcha") > 0).alias("has_captcha"),
        contains_any(low, rules.SIGNUP_WORDS).alias("has_signup_words"),
        contains_any(low, rules.SUCCESS_WORDS).alias("has_success_words"),
        F.when(email_inputs + text_inputs == 0, "no_forms_found").otherwise("forms_found").alias("status"),
        "fetched_at",
    )


PLACEMENTS = (("popup", ("popup", "modal", "overlay", "klaviyo-form")),
              ("newsletter", ("newsletter", "subscribe", "signup", "sign-up")),
              ("footer", ("footer",)),
              ("header", ("header", "nav")))


def _placement(context: Column) -> Column:
    low = F.lower(context)
    out = None
    for name, words in PLACEMENTS:
        cond = contains_any(low, words)
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out.otherwise("inline")


def page_form_inputs(pages: DataFrame) -> DataFrame:
    """One row per distinct candidate email input of each page: its attributes, enclosing
    form, placement and whether the form looks like a login form."""
    html = or_empty("html")
    forms = pages.select("domain", "url", F.posexplode(F.regexp_extract_all(html, F.lit(FORM_BLOCK), 0))
                         .alias("form_index", "_form"))
    form_attrs = F.regexp_extract(F.col("_form"), r"(?is)^<form\b([^>]*)>", 1)
    in_forms = forms.select(
        "domain", "url", F.col("form_index").cast("int").alias("form_index"),
        F.coalesce(_attr(F.concat(F.lit("<form "), form_attrs), "id"),
                   _attr(F.concat(F.lit("<form "), form_attrs), "action")).alias("form"),
        form_attrs.alias("_ctx"),
        F.lower(F.col("_form")).rlike(r"login|sign in|password").alias("is_login"),
        F.explode(F.regexp_extract_all(F.col("_form"), F.lit(INPUT_TAG), 0)).alias("_tag"))
    outside = pages.select(
        "domain", "url", F.lit(None).cast("int").alias("form_index"), F.lit(None).cast("string").alias("form"),
        F.lit("").alias("_ctx"), F.lit(False).alias("is_login"),
        F.explode(F.regexp_extract_all(F.regexp_replace(html, FORM_BLOCK, ""), F.lit(INPUT_TAG), 0)).alias("_tag"))
    tags = in_forms.unionByName(outside).filter(_is_email_input(F.col("_tag")))
    t = F.col("_tag")
    return (tags.select("domain", "url", "form_index", "form",
                        F.lower(F.coalesce(_attr(t, "type"), F.lit("text"))).alias("type"),
                        _attr(t, "name").alias("name"), _attr(t, "id").alias("id"),
                        _attr(t, "placeholder").alias("placeholder"),
                        _placement(F.concat_ws(" ", F.col("_ctx"), t)).alias("placement"), "is_login")
            .dropDuplicates(["domain", "url", "form_index", "type", "name", "id", "placeholder"]))
