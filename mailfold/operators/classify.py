"""Mail classifiers: noise flags, marketing gates and scores, subject types.

Every classifier is a set of column expressions over one row, so a whole
table is classified in a single narrow stage with no shuffle.  Term tests are
case-insensitive substring tests and each term counts once; the word lists
live in ``functions.rules`` and can be replaced per call.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import rules
from ..functions.text import contains_any, count_terms, has, lower_text, or_empty


def _lowered(terms: Iterable[str]) -> list[str]:
    return [t.lower() for t in terms if t]


def noise_reason(subject: Column, sender: Column, own_terms: Sequence[str] = ()) -> Column:
    """First matching reason a message is not marketing mail, else NULL (bodies ignored)."""
    s = or_empty(subject)
    ls = F.lower(s)
    lsender = F.lower(or_empty(sender))
    robot = F.instr(lsender, "reply") > 0
    return (F.when(contains_any(ls, _lowered(own_terms)), "own_term")
            .when(s.rlike("(?U)" + rules.PIPE_CODES), "pipe_codes")
            .when(ls.startswith("re:"), "reply")
            .when(ls.startswith("fwd:") | ls.startswith("fw:"), "forward")
            .when(contains_any(lsender, rules.WARMUP_SENDER_TERMS), "warmup_sender")
            .when(contains_any(ls, rules.WARMUP_SUBJECT_TERMS), "warmup_subject")
            .when(F.regexp_count(s, F.lit(rules.CODE_RUN)) > 2, "code_run")
            .when(robot & contains_any(lsender, rules.ROBOT_TERMS), "robot"))


def flag_noise(emails: DataFrame, own_terms: Sequence[str] = ()) -> DataFrame:
    """``exclusion_reason`` per message: own term, pipe codes, reply, forward, warm-up, code run, robot."""
    return emails.select("email_id", noise_reason(F.col("subject"), F.col("sender_email"),
                                                  own_terms).alias("exclusion_reason"))


def ingest_gate(sender: Column, subject: Column, text: Column,
                own_terms: Sequence[str] = (), check_codes: bool = True) -> Column:
    """The ingest marketing gate.

    False for subjects ending in a 7-8 character code, or for block terms
    (and the owner's own terms) in sender or subject; otherwise true when
    sender, subject or text holds any gate term.
    """
    lsender, lsubject, ltext = lower_text(sender), lower_text(subject), lower_text(text)
    block = _lowered(own_terms) + list(rules.GATE_BLOCK_TERMS)
    blocked = contains_any(lsender, block) | contains_any(lsubject, block)
    if check_codes:
        blocked = blocked | or_empty(subject).rlike(rules.END_CODE)
    wanted = (contains_any(lsender, rules.GATE_MARKETING_TERMS)
              | contains_any(lsubject, rules.GATE_MARKETING_TERMS)
              | contains_any(ltext, rules.GATE_MARKETING_TERMS))
    return ~blocked & wanted


def gate_marketing(emails: DataFrame, own_terms: Sequence[str] = ()) -> DataFrame:
    """``is_marketing`` under the ingest gate."""
    return emails.select("email_id", ingest_gate(F.col("sender_email"), F.col("subject"),
                                                 F.col("text_content"), own_terms).alias("is_marketing"))


def permissive_gate(sender: Column, subject: Column) -> Column:
    """Only the block test, without ``quick question``."""
    return ~(contains_any(lower_text(sender), rules.PERMISSIVE_BLOCK_TERMS)
             | contains_any(lower_text(subject), rules.PERMISSIVE_BLOCK_TERMS))


def brand_gate(sender: Column, subject: Column) -> Column:
    """Genuine brand mail: no outreach term, a brand term, and a role sender address."""
    lsender, lsubject = lower_text(sender), lower_text(subject)
    outreach = contains_any(lsender, rules.OUTREACH_TERMS) | contains_any(lsubject, rules.OUTREACH_TERMS)
    brand = contains_any(lsender, rules.BRAND_TERMS) | contains_any(lsubject, rules.BRAND_TERMS)
    role = contains_any(lsender, rules.ROLE_SENDERS)
    return ~outreach & brand & role


def retail_gate(sender: Column, subject: Column, text: Column, html: Column, own_terms: Sequence[str] = ()) -> Column:
    """The brand gate with more retail wording, looked for in the whole body too (HTML only without text)."""
    lsender, lsubject = lower_text(sender), lower_text(subject)
    lbody = F.lower(F.when(or_empty(text) != "", text).otherwise(or_empty(html)))
    outreach = (*rules.OUTREACH_TERMS, *rules.RETAIL_OUTREACH_TERMS, *_lowered(own_terms))
    wording = rules.BRAND_TERMS + rules.RETAIL_BRAND_TERMS
    return (~(contains_any(lsender, outreach) | contains_any(lsubject, outreach))
            & contains_any(lsender, rules.ROLE_SENDERS + rules.RETAIL_ROLE_SENDERS)
            & (contains_any(lsender, wording) | contains_any(lsubject, wording) | contains_any(lbody, wording)))


def gate_legitimate_brands(emails: DataFrame) -> DataFrame:
    """``is_brand`` per message."""
    return emails.select("email_id", brand_gate(F.col("sender_email"), F.col("subject")).alias("is_brand"))


def _body(text: Column, html: Column) -> Column:
    return F.concat(or_empty(text), F.lit(" "), or_empty(html))


def _more_tags(text: Column, n: int) -> Column:
    """True for more than ``n`` markup tags; the search ends at the first tag beyond ``n``."""
    return text.rlike(rf"(?s)\A(?:.*?{rules.HTML_TAG}){{{n + 1}}}+")


def marketing_score(text: Column, html: Column, sender: Column, noreply_bonus: bool = True,
                    tags_in_html_only: bool = False) -> Column:
    """Weighted marketing evidence (standard profile).

    +1 per keyword in the lower body, +2 per sender pattern, +3 for an
    unsubscribe mention, +2 for more than 50 markup tags and, with
    ``noreply_bonus``, +3 for a noreply sender.
    """
    body = _body(text, html)
    content = F.lower(body)
    lsender = lower_text(sender)
    tagged = or_empty(html) if tags_in_html_only else body
    score = (count_terms(content, rules.MARKETING_KEYWORDS)
             + count_terms(lsender, rules.MARKETING_SENDER_PATTERNS, 2)
             + F.when(has(content, "unsubscribe"), 3).otherwise(0)
             + F.when(_more_tags(tagged, 50), 2).otherwise(0))
    if noreply_bonus:
        score = score + F.when(contains_any(lsender, ("noreply", "no-reply")), 3).otherwise(0)
    return score.cast("long")


def score_marketing(emails: DataFrame) -> DataFrame:
    """``score`` and ``is_marketing`` (score >= 3 and HTML present) per message."""
    score = marketing_score(F.col("text_content"), F.col("html_content"), F.col("sender_email"))
    return emails.select("email_id", score.alias("score"),
                         ((score >= 3) & (or_empty("html_content") != "")).alias("is_marketing"))


def compare_marketing_profiles(emails: DataFrame) -> DataFrame:
    """Each message's score and verdict under the standard profile and three looser ones, which need no HTML.

    The looser scores are the standard one plus or minus the points in which
    they differ, so each term is looked for in a body once.
    """
    text, html, sender = F.col("text_content"), F.col("html_content"), F.col("sender_email")
    body = _body(text, html)
    content, lsender = F.lower(body), lower_text(sender)
    # The bonuses start above 20, 30 and 50 tags, so only messages with up to 50 need the exact count.
    tags = F.when(_more_tags(body, 50), 51).otherwise(F.regexp_count(body, F.lit(rules.HTML_TAG)))
    found = emails.select(
        "email_id", (or_empty(html) != "").alias("_html"), marketing_score(text, html, sender).alias("standard"),
        tags.alias("_tags"),
        (count_terms(lsender, ("info@", "news@"), 2) + count_terms(content, rules.LOOSE_KEYWORDS)).alias("_looser"),
        count_terms(content, rules.PRESSURE_KEYWORDS).alias("_pressure"),
        count_terms(content, ("bestseller", "clearance")).alias("_stock"),
        count_terms(content, ("unsubscribe",)).alias("_unsubscribe"),
        contains_any(content, rules.SUBSCRIPTION_PHRASES).alias("_subscription"),
        contains_any(content, rules.MEETING_PHRASES).alias("_meeting"))
    tags = F.col("_tags")
    untagged = F.col("standard") - F.when(tags > 50, 2).otherwise(0) + F.col("_looser")
    relaxed = (untagged - F.col("_pressure") + F.col("_unsubscribe") + F.when(tags > 20, 1).otherwise(0)
               + F.when(F.col("_subscription"), 3).otherwise(0))
    loose = untagged + F.col("_stock")
    scores = {"standard": F.col("standard"), "relaxed": F.when(F.col("_meeting"), 0).otherwise(relaxed),
              "broad": loose + F.when(tags > 30, 2).otherwise(0), "loose": loose}
    scored = found.select("email_id", "_html", *(c.cast("long").alias(f"{n}_score") for n, c in scores.items()))
    least = {"standard": 3, "relaxed": 1, "broad": 2, "loose": 1}
    passed = {n: F.col(f"{n}_score") >= points for n, points in least.items()}
    passed["standard"] = passed["standard"] & F.col("_html")
    return scored.select("email_id", *(f"{n}_score" for n in scores), *(c.alias(f"is_{n}") for n, c in passed.items()))


def score_promotion(emails: DataFrame, own_terms: Sequence[str] = ()) -> DataFrame:
    """Promotion and brand-footer evidence in the body; ``passes`` for clear promotions.

    A message passes with promotion >= 3 and footer >= 1, unless its body
    holds an outreach pitch or pipe-separated codes, or its sender an own term.
    """
    body = _body(F.col("text_content"), F.col("html_content"))
    content = F.lower(body)
    promo = (count_terms(content, rules.PROMO_STRONG_TERMS, 3)
             + count_terms(content, rules.PROMO_WEAK_TERMS, 2)
             + F.when(content.rlike("(?U)" + rules.PERCENT_OFF), 3).otherwise(0)
             + F.when(content.rlike(rules.DOLLAR_AMOUNT), 2).otherwise(0)
             + F.when(content.rlike("(?U)" + rules.CALL_TO_ACTION), 3).otherwise(0)).cast("long")
    brand = count_terms(content, rules.FOOTER_TERMS)
    rejected = (contains_any(content, rules.PITCH_TERMS)
                | contains_any(lower_text("sender_email"), _lowered(own_terms))
                | body.rlike("(?U)" + rules.PIPE_CODES7))
    return emails.select("email_id", promo.alias("promo_score"), brand.alias("brand_score"),
                         ((promo >= 3) & (brand >= 1) & ~rejected).alias("passes"))


def categorize_emails(emails: DataFrame) -> DataFrame:
    """Marketing, cold email or warm-up, comparing marketing and outreach evidence.

    ``m`` is the marketing score without the noreply bonus, counting tags in
    the HTML only; ``c`` counts outreach terms in the text and HTML plus one
    for a personal greeting.  The subject doesn't count.
    """
    m = marketing_score(F.col("text_content"), F.col("html_content"), F.col("sender_email"),
                        noreply_bonus=False, tags_in_html_only=True)
    talk = F.lower(_body(F.col("text_content"), F.col("html_content")))
    c = (count_terms(talk, rules.COLD_TERMS)
         + F.when(talk.rlike("(?U)" + rules.GREETING), 1).otherwise(0)).cast("long")
    noreply = contains_any(or_empty("sender_email"), ("noreply", "no-reply"))
    category = (F.when(m >= 3, "marketing").when(c >= 2, "cold_email").when(noreply, "marketing")
                .when(m > c, "marketing").when(c > 0, "cold_email").otherwise("warmup"))
    return emails.select("email_id", m.alias("marketing_score"), c.alias("cold_score"),
                         category.alias("category"))


def subject_type(subject: Column, sender: Column) -> Column:
    """welcome, newsletter, confirmation, promotional or other; first hit wins."""
    ls = lower_text(subject)
    return (F.when(contains_any(ls, rules.SUBJECT_WELCOME), "welcome")
            .when(contains_any(ls, rules.SUBJECT_NEWSLETTER)
                  | (F.instr(lower_text(sender), "unsubscribe") > 0), "newsletter")
            .when(contains_any(ls, rules.SUBJECT_CONFIRMATION), "confirmation")
            .when(contains_any(ls, rules.SUBJECT_PROMOTIONAL), "promotional")
            .otherwise("other"))


def classify_subjects(emails: DataFrame) -> DataFrame:
    return emails.select("email_id", subject_type(F.col("subject"), F.col("sender_email")).alias("subject_type"))


def promo_signals(emails: DataFrame) -> DataFrame:
    """Subject discount and urgency flags, body lengths and a markup quality label."""
    ls = lower_text("subject")
    html_length = F.length(or_empty("html_content")).cast("long")
    return emails.select(
        "email_id",
        contains_any(ls, rules.PROMO_DISCOUNT_TERMS).alias("has_discount"),
        contains_any(ls, rules.PROMO_URGENCY_TERMS).alias("has_urgency"),
        F.length(or_empty("text_content")).cast("long").alias("text_length"),
        html_length.alias("html_length"),
        F.when(html_length > 1000, "high").otherwise("medium").alias("quality"),
    )


def since(as_of, days: int) -> Column:
    """``as_of`` minus ``days`` days, as a timestamp."""
    return F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(days)} DAYS")


def confirmation_filter(subject: Column, text: Column, html: Column) -> Column:
    """Messages asking to confirm a subscription or verify an address (unanchored patterns)."""
    ls, lt, lh = lower_text(subject), lower_text(text), lower_text(html)
    return (ls.like("%confirm%subscription%") | ls.like("%verify%email%")
            | ls.like("%activate%account%") | ls.like("%complete%signup%")
            | ls.like("%welcome%confirm%")
            | lt.like("%confirm%subscription%") | lt.like("%click%confirm%")
            | lh.like("%confirm%subscription%"))


def confirmation_emails(emails: DataFrame, as_of, days: int = 30, limit: int | None = None) -> DataFrame:
    """Recent confirmation requests; with ``limit``, the newest ones by processing time."""
    rows = (emails.filter(F.col("processed_at") >= since(as_of, days))
            .filter(confirmation_filter(F.col("subject"), F.col("text_content"), F.col("html_content")))
            .select("email_id", "sender_domain", "subject", "processed_at"))
    if limit is not None:
        rows = rows.orderBy(F.col("processed_at").desc()).limit(limit)
    return rows


def category_shares(labelled: DataFrame, column: str) -> DataFrame:
    """Count and percent of rows per value of ``column`` (NULL a value of its own).

    Counting is a partial aggregate; the total is a window over the handful
    of resulting groups.
    """
    counts = labelled.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("messages"))
    total = F.sum("messages").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("pct", F.col("messages") * 100.0 / total)
