"""Links in mail bodies: extraction, tracking flags, content links and link intent.

Links are extracted with ``regexp_extract_all`` into arrays and shaped with
higher-order array functions, all inside one narrow stage per table; only
the final ``posexplode`` turns them into rows.  Nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import contains_any, or_empty, strip
from . import classify

# A value up to its own closing quote; it may hold the other kind.
QUOTED = r"""("[^"]*"|'[^']*')"""
# href="..." or href='...' (attribute name in any case)
HREF = "(?i)href=" + QUOTED
# An anchor with an href and text holding no tag: group 1 the href, group 2 the text.
ANCHOR = rf"(?i)<a\b[^>]*?href={QUOTED}[^>]*>([^<]*)</a>"
# A URL in plain text.
TEXT_URL = r"""(?U)https?://[^\s<>"]+[^\s<>".,)]"""
# Token separators for loose link finding.
TOKEN_SPLIT = r"""(?U)[\s<>"']+"""


def _unquoted(html: Column, pattern: str) -> Column:
    """The first group of every match, without its quotes."""
    return F.transform(F.regexp_extract_all(or_empty(html), F.lit(pattern), 1),
                       lambda v: F.substr(v, F.lit(2), F.length(v) - 2))


def all_hrefs(html: Column) -> Column:
    """Every href value, in order, duplicates kept."""
    return _unquoted(html, HREF)


def kept_hrefs(html: Column) -> Column:
    """Hrefs except in-page anchors, mail and phone links."""
    return F.filter(all_hrefs(html), lambda u: ~(u.startswith("#") | u.startswith("mailto:")
                                                 | u.startswith("tel:")))


def is_tracking(url: Column) -> Column:
    return contains_any(F.lower(url), rules.TRACKER_TERMS)


def url_host(url: Column) -> Column:
    """Lower-cased text between ``://`` and the next ``/``, ``?`` or ``#``; NULL without ``://``."""
    return F.when(F.instr(url, "://") > 0, F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1)))


def extract_links(emails: DataFrame) -> DataFrame:
    """One row per kept href with its position, anchor text, host and tracking flag.

    The anchor text is that of the first ``<a>`` with exactly this href whose
    content holds no tag, else ``Unknown``.  Anchors are read once per
    message as two aligned arrays and looked up by position.
    """
    html = F.col("html_content")
    staged = emails.select(
        "email_id",
        kept_hrefs(html).alias("_urls"),
        _unquoted(html, ANCHOR).alias("_anchor_urls"),
        F.regexp_extract_all(or_empty(html), F.lit(ANCHOR), 2).alias("_anchor_texts"),
    )
    exploded = staged.select("email_id", "_anchor_urls", "_anchor_texts",
                             F.posexplode("_urls").alias("position", "url"))
    at = F.array_position(F.col("_anchor_urls"), F.col("url"))
    text = F.when(at > 0, strip(F.element_at(F.col("_anchor_texts"), at.cast("int")))).otherwise("Unknown")
    return exploded.select("email_id", F.col("position").cast("int"), "url", text.alias("text"),
                           url_host(F.col("url")).alias("host"), is_tracking(F.col("url")).alias("is_tracking"))


def email_link_stats(emails: DataFrame) -> DataFrame:
    """Per message: link and tracking-link counts, body lengths, HTML flag and a preview."""
    urls = kept_hrefs(F.col("html_content"))
    text, html = or_empty("text_content"), or_empty("html_content")
    preview = (F.when(text != "", F.concat(F.substring(text, 1, 200), F.lit("...")))
               .when(html != "", F.concat(F.substring(html, 1, 200), F.lit("..."))))
    return emails.select(
        "email_id",
        F.size(urls).cast("long").alias("total_links"),
        F.size(F.filter(urls, is_tracking)).cast("long").alias("tracking_links"),
        F.length(text).cast("long").alias("text_length"),
        F.length(html).cast("long").alias("html_length"),
        (F.length(html) > 0).alias("has_html"),
        preview.alias("preview"),
    )


def content_link_array(html: Column, text: Column, domain: Column) -> Column:
    """Followable links of a message, deduplicated in order, sender-domain links first."""
    found = F.concat(all_hrefs(html), F.regexp_extract_all(or_empty(text), F.lit(TEXT_URL), 0))
    kept = F.filter(found, lambda u: ~contains_any(F.lower(u), rules.SKIP_LINK_TERMS))
    cleaned = F.transform(kept, lambda u: F.regexp_replace(strip(u), r"[.,)]+$", ""))
    valid = F.array_distinct(F.filter(cleaned, lambda u: u.startswith("http") & (F.length(u) > 10)))
    has_domain = domain.isNotNull() & (domain != "")
    own = F.filter(valid, lambda u: has_domain & (F.instr(u, domain) > 0))
    other = F.filter(valid, lambda u: ~(has_domain & (F.instr(u, domain) > 0)))
    return F.concat(own, other)


def content_links(emails: DataFrame) -> DataFrame:
    """One row per followable content link; ``rank`` from 0, sender-domain links first."""
    links = content_link_array(F.col("html_content"), F.col("text_content"), F.col("sender_domain"))
    return (emails.select("email_id", F.posexplode(links).alias("rank", "url"))
            .select("email_id", F.col("rank").cast("int"), "url"))


def loose_links(text: Column, html: Column) -> Column:
    """Links written anywhere in the bodies: tokens starting with a scheme or ``www.``.

    Tokens are split on white space, ``<``, ``>`` and quotes first, so no
    pattern backtracks over a long token; trailing punctuation is trimmed,
    ``www.`` gets ``https://`` and duplicates keep their first place.
    """
    body = F.concat(or_empty(text), F.lit(" "), or_empty(html))
    tokens = F.transform(F.split(body, TOKEN_SPLIT), lambda t: F.regexp_replace(t, r"[.,;:!?)]+$", ""))
    linked = F.transform(tokens, lambda t: F.when(t.rlike(r"^www\..+"), F.concat(F.lit("https://"), t))
                         .when(t.rlike(r"(?i)^https?://.+"), t))
    return F.array_distinct(F.filter(linked, lambda u: u.isNotNull()))


def link_intent(url: Column, subject: Column) -> Column:
    """opt_out, confirmation, engagement or none."""
    lu, ls = F.lower(url), F.lower(or_empty(subject))
    return (F.when(F.instr(lu, "unsubscribe") > 0, "opt_out")
            .when(contains_any(lu, rules.CONFIRM_URL_TERMS)
                  | contains_any(ls, rules.CONFIRM_SUBJECT_PHRASES), "confirmation")
            .when(contains_any(lu, rules.BROWSE_TERMS), "engagement")
            .otherwise("none"))


def classify_link_intent(emails: DataFrame) -> DataFrame:
    """One row per loose link of each message with its intent; code-mail subjects are skipped."""
    subject = or_empty("subject")
    coded = subject.rlike(rules.END_CODE) | subject.rlike(rules.MID_CODE)
    rows = (emails.filter(~coded)
            .select("email_id", "subject",
                    F.explode(loose_links(F.col("text_content"), F.col("html_content"))).alias("url")))
    return rows.select("email_id", "url", link_intent(F.col("url"), F.col("subject")).alias("intent"))


def confirmation_links(emails: DataFrame, as_of, days: int = 30) -> DataFrame:
    """For each recent confirmation message, the link a person would click to confirm.

    The first content link naming confirm, verify, activate or complete,
    else the first content link, else NULL.  Links are reported, never visited.
    """
    recent = (emails.filter(F.col("processed_at") >= classify.since(as_of, days))
              .filter(classify.confirmation_filter(F.col("subject"), F.col("text_content"),
                                                   F.col("html_content"))))
    links = content_link_array(F.col("html_content"), F.col("text_content"), F.col("sender_domain"))
    staged = recent.select("email_id", "sender_domain", links.alias("_links"))
    confirming = F.filter("_links", lambda u: contains_any(F.lower(u), rules.CONFIRM_LINK_WORDS))
    link = F.coalesce(F.try_element_at(confirming, F.lit(1)), F.try_element_at(F.col("_links"), F.lit(1)))
    return staged.select("email_id", "sender_domain", link.alias("link"))
