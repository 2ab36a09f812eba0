"""Newsletter signups: registration, matching to sending brands, receipts and gaps.

Matching a signup to senders "by brand OR by domain" is planned as two
equi-joins whose results are combined, the second excluding pairs the first
already found, so no nested-loop join is needed and a pair matching both
ways counts once.  Mail is aggregated per (brand, domain) before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import rules
from ..functions.domains import domain_brand, domain_compare, domain_key, domain_suffixes
from ..functions.ranking import global_row_number
from ..functions.text import blank_to_null, or_empty, strip
from .brands import brand_profile, one_row_join
from .mailbox import latest_rows


# --- registration and normalisation -----------------------------------------

def parse_signup_date(text: Column, as_of) -> Column:
    """``yyyy-MM-dd`` or ``MM/dd/yyyy`` at midnight UTC, else ``as_of``."""
    s = strip(text)
    return F.coalesce(F.try_to_timestamp(s, F.lit("yyyy-M-d")), F.try_to_timestamp(s, F.lit("M/d/yyyy")),
                      F.lit(as_of).cast("timestamp"))


def register_signups(signup_list: DataFrame, as_of) -> DataFrame:
    """Signup records from spreadsheet rows, with ``rejection`` set on rows that fail validation.

    Brand, domain and address are stripped and all three are required.
    Accepted rows get id ``domain_address_yyyyMMdd``, the domain as the one
    expected sender, a zero counter, status ``pending`` and method ``bulk``.
    """
    brand, domain, address = strip(F.col("brand_name")), strip(F.col("domain")), strip(F.col("signup_email"))
    date = parse_signup_date(F.col("signup_date"), as_of)
    missing = (F.when(brand.isNull() | (brand == ""), "missing brand_name")
               .when(domain.isNull() | (domain == ""), "missing domain")
               .when(address.isNull() | (address == ""), "missing signup_email"))
    return signup_list.select(
        F.concat_ws("_", domain, address, F.date_format(date, "yyyyMMdd")).alias("signup_id"),
        brand.alias("brand_name"), domain.alias("brand_domain"), address.alias("signup_email"),
        date.alias("signup_date"), F.lit("bulk").alias("signup_method"),
        F.array(domain).alias("expected_sender_domains"),
        F.lit(None).cast("timestamp").alias("first_email_received"),
        F.lit(0).cast("long").alias("total_emails_received"),
        F.lit(None).cast("timestamp").alias("last_email_received"),
        F.lit("pending").alias("signup_status"), F.col("notes"), missing.alias("rejection"))


SIGNUP_COLUMNS = ("signup_id", "brand_name", "brand_domain", "signup_email", "signup_date", "signup_method",
                  "expected_sender_domains", "total_emails_received", "signup_status")


def normalize_brand(c: Column) -> Column:
    """Brand key: lower, stripped, one trailing legal suffix dropped, punctuation removed, spaces collapsed."""
    suffixes = "|".join(s.replace(".", r"\.") for s in sorted(rules.LEGAL_SUFFIXES, key=len, reverse=True))
    s = F.lower(strip(c))
    s = F.regexp_replace(s, rf"(?U)\s+({suffixes})$", "")
    s = F.regexp_replace(s, r"(?U)[^\w\s]", "")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    return strip(s)


def normalize_brand_names(signup_list: DataFrame) -> DataFrame:
    return signup_list.select("brand_name", normalize_brand(F.col("brand_name")).alias("normalized"))


def normalize_domains(signup_list: DataFrame) -> DataFrame:
    """Comparison key, compare key, site URL and link URL of each domain, with a change flag."""
    from ..functions.domains import domain_key, domain_site, domain_url
    rows = signup_list.filter(F.col("domain").isNotNull())
    empty = strip(F.col("domain")) == ""
    key = domain_key("domain")
    return rows.select(
        "domain", key.alias("key"), domain_compare("domain").alias("compare"),
        F.when(empty, F.lit("")).otherwise(domain_site("domain")).alias("site"),
        F.when(empty, F.lit("")).otherwise(domain_url("domain")).alias("url"),
        F.when(key != F.col("domain"), "CHANGED").otherwise("NO_CHANGE").alias("key_status"))


# --- signup list against annotated brands -----------------------------------

def listed_signups(signup_list: DataFrame) -> DataFrame:
    """Spreadsheet rows with a non-empty stripped brand and domain, stripped."""
    brand, domain = strip(F.col("brand_name")), strip(F.col("domain"))
    return (signup_list.select(brand.alias("signup_brand"), domain.alias("signup_domain"))
            .filter(F.col("signup_brand").isNotNull() & (F.col("signup_brand") != "")
                    & F.col("signup_domain").isNotNull() & (F.col("signup_domain") != "")))


def compare_signups(signup_list: DataFrame, legacy: DataFrame) -> DataFrame:
    """Each signup matched to an annotated brand by brand key, else domain key; plus untracked brands.

    Brand and domain keys share one lookup; where several profiles give the
    same key the one with the fewest emails wins (then brand, then domain).
    """
    profile = brand_profile(legacy).select(
        "brand_name", "sender_domain", "emails",
        normalize_brand(F.col("brand_name")).alias("_bkey"), domain_compare("sender_domain").alias("_dkey"))
    keyed = (profile.select(F.col("_bkey").alias("key"), "emails", "brand_name", "sender_domain")
             .unionByName(profile.select(F.col("_dkey").alias("key"), "emails", "brand_name", "sender_domain")))
    lookup = (keyed.groupBy("key")
              .agg(F.min(F.struct("emails", "brand_name", "sender_domain")).alias("_w"))
              .select("key", F.col("_w.brand_name").alias("_pb"), F.col("_w.sender_domain").alias("_pd")))
    signups = listed_signups(signup_list).select(
        "*", normalize_brand(F.col("signup_brand")).alias("_bkey"), domain_compare("signup_domain").alias("_dkey"))
    by_brand = lookup.select(F.col("key").alias("_bkey"), F.col("_pb").alias("_bb"), F.col("_pd").alias("_bd"))
    by_domain = lookup.select(F.col("key").alias("_dkey"), F.col("_pb").alias("_db"), F.col("_pd").alias("_dd"))
    matched = signups.join(by_brand, "_bkey", "left").join(by_domain, "_dkey", "left")
    kind = F.when(F.col("_bb").isNotNull(), "brand").when(F.col("_db").isNotNull(), "domain").otherwise("none")
    listed = matched.select(
        "signup_brand", "signup_domain", kind.alias("match_type"),
        F.when(F.col("_bb").isNotNull(), F.col("_bb")).otherwise(F.col("_db")).alias("profile_brand"),
        F.when(F.col("_bb").isNotNull(), F.col("_bd")).otherwise(F.col("_dd")).alias("profile_domain"))
    signup_keys = (signups.select(F.col("_bkey").alias("key")).unionByName(signups.select(F.col("_dkey").alias("key")))
                   .distinct())
    untracked = (profile.join(signup_keys.withColumnRenamed("key", "_bkey"), "_bkey", "left_anti")
                 .join(signup_keys.withColumnRenamed("key", "_dkey"), "_dkey", "left_anti")
                 .select(F.lit(None).cast("string").alias("signup_brand"),
                         F.lit(None).cast("string").alias("signup_domain"),
                         F.lit("untracked").alias("match_type"),
                         F.col("brand_name").alias("profile_brand"), F.col("sender_domain").alias("profile_domain")))
    return listed.unionByName(untracked)


def comparison_summary(comparison: DataFrame, profile: DataFrame) -> DataFrame:
    """Signups, analysed brands, matched, missing, untracked and conversion percent."""
    kind = F.col("match_type")
    counts = comparison.agg(
        F.count_if(kind != "untracked").alias("signups"),
        F.count_if(kind.isin("brand", "domain")).alias("matched"),
        F.count_if(kind == "none").alias("missing"),
        F.count_if(kind == "untracked").alias("untracked"))
    brands = profile.agg(F.count(F.lit(1)).alias("analysed_brands"))
    joined = one_row_join(counts, brands)
    conversion = F.coalesce(F.round(F.try_divide(F.col("matched") * 100.0, F.col("signups")), 1), F.lit(0.0))
    return joined.select("signups", "analysed_brands", "matched", "missing", "untracked",
                         conversion.alias("conversion"))


# --- signups against sending brands -----------------------------------------

def sender_groups(legacy: DataFrame) -> DataFrame:
    """Annotated mail per (brand, domain) with a non-empty brand."""
    return (legacy.filter(F.col("brand_name").isNotNull() & (F.col("brand_name") != ""))
            .groupBy(F.col("brand_name").alias("sender_brand"), "sender_domain")
            .agg(F.count(F.lit(1)).alias("emails"), F.max("processing_timestamp").alias("last_seen")))


def gap_analysis(signups: DataFrame, legacy: DataFrame, as_of) -> DataFrame:
    """``matched`` signup-sender pairs, ``no_emails_received`` silent signups and
    ``emails_not_in_analysis`` senders nobody signed up to."""
    groups = sender_groups(legacy)
    s = signups.select("signup_id", "brand_name", "brand_domain", "signup_date", "total_emails_received")
    days = F.datediff(F.to_date(F.lit(as_of).cast("timestamp")), F.to_date("signup_date")).cast("int")
    by_brand = s.join(groups, s["brand_name"] == groups["sender_brand"])
    by_domain = (s.join(groups, s["brand_domain"] == groups["sender_domain"])
                 .filter(~F.coalesce(s["brand_name"] == groups["sender_brand"], F.lit(False))))
    cols = ["signup_id", "brand_name", "brand_domain", "sender_brand", "sender_domain", "emails", "last_seen"]
    matched = (by_brand.select(*cols, days.alias("days_since_signup"))
               .unionByName(by_domain.select(*cols, days.alias("days_since_signup")))
               .withColumn("category", F.lit("matched")))
    brands = groups.select(F.col("sender_brand").alias("brand_name")).distinct()
    domains = groups.select(F.col("sender_domain").alias("brand_domain")).filter(F.col("brand_domain").isNotNull()).distinct()
    silent = (s.join(brands, "brand_name", "left_anti").join(domains, "brand_domain", "left_anti")
              .filter(F.col("total_emails_received") == 0)
              .select("signup_id", "brand_name", "brand_domain",
                      F.lit(None).cast("string").alias("sender_brand"),
                      F.lit(None).cast("string").alias("sender_domain"),
                      F.lit(0).cast("long").alias("emails"), F.lit(None).cast("timestamp").alias("last_seen"),
                      days.alias("days_since_signup"), F.lit("no_emails_received").alias("category")))
    signup_brands = s.select(F.col("brand_name").alias("sender_brand")).filter(F.col("sender_brand").isNotNull()).distinct()
    signup_domains = s.select(F.col("brand_domain").alias("sender_domain")).filter(F.col("sender_domain").isNotNull()).distinct()
    untracked = (groups.join(signup_brands, "sender_brand", "left_anti")
                 .join(signup_domains, "sender_domain", "left_anti")
                 .select(F.lit(None).cast("string").alias("signup_id"), F.lit(None).cast("string").alias("brand_name"),
                         F.lit(None).cast("string").alias("brand_domain"), "sender_brand", "sender_domain",
                         "emails", "last_seen", F.lit(None).cast("int").alias("days_since_signup"),
                         F.lit("emails_not_in_analysis").alias("category")))
    return (matched.unionByName(silent).unionByName(untracked)
            .select("category", "signup_id", "brand_name", "brand_domain", "sender_brand", "sender_domain",
                    F.col("emails").cast("long"), "last_seen", "days_since_signup"))


def gap_summary(gap: DataFrame) -> DataFrame:
    """Category counts (pairs, not signups), conversion and advice flags."""
    c = F.col("category")
    counts = gap.agg(F.count_if(c == "matched").alias("matched"),
                     F.count_if(c == "no_emails_received").alias("silent"),
                     F.count_if(c == "emails_not_in_analysis").alias("untracked"))
    conversion = F.col("matched") * 100.0 / F.greatest(F.lit(1), F.col("matched") + F.col("silent"))
    return counts.select("matched", "silent", "untracked", conversion.alias("conversion"),
                         (F.col("silent") > 0).alias("advise_follow_up"),
                         (F.col("untracked") > 0).alias("advise_track"),
                         (F.round(conversion, 0) < 70).alias("advise_review"))


# --- receipt counters ---------------------------------------------------------

def email_brands(emails: DataFrame, legacy: DataFrame) -> DataFrame:
    """Mail per (sender, subject, domain) with its brand: the annotation's brand for that sender
    and subject, else the domain brand; ``_n`` messages, ``_first`` and ``_last`` processing time.

    Mail is counted before the annotation join, so a campaign sent to many
    mailboxes joins once instead of once per copy.
    """
    mail = (emails.groupBy("sender_email", "subject", "sender_domain")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("processed_at").alias("_first"),
                 F.max("processed_at").alias("_last")))
    annotated = (legacy.filter(F.col("brand_name").isNotNull() & (F.col("brand_name") != ""))
                 .groupBy("sender_email", "subject").agg(F.min("brand_name").alias("_annotated")))
    return (mail.join(annotated, ["sender_email", "subject"], "left")
            .withColumn("brand", F.coalesce("_annotated", domain_brand(F.col("sender_domain"))))
            .drop("_annotated"))


def receipt_totals(signups: DataFrame, branded: DataFrame) -> DataFrame:
    """Matches per distinct (signup_id, brand, domain, status): count, first and last processing time.

    Mail is first counted per (brand, domain), so a hot sender is one row
    per task before the two equi-joins; pairs matching by both brand and
    domain are counted once.
    """
    mail = (branded.groupBy(F.lower("brand").alias("_brand"), "sender_domain")
            .agg(F.sum("_n").alias("_n"), F.min("_first").alias("_first"), F.max("_last").alias("_last")))
    keys = (signups.filter(F.col("signup_status").isNotNull() & (F.col("signup_status") != "inactive"))
            .select("signup_id", "brand_name", "brand_domain", "signup_status").distinct()
            .withColumn("_sb", F.lower("brand_name")))
    by_brand = keys.join(mail, keys["_sb"] == mail["_brand"])
    by_domain = (keys.join(mail, keys["brand_domain"] == mail["sender_domain"])
                 .filter(~F.coalesce(keys["_sb"] == mail["_brand"], F.lit(False))))
    cols = ["signup_id", "brand_name", "brand_domain", "signup_status", "_n", "_first", "_last"]
    return (by_brand.select(*cols).unionByName(by_domain.select(*cols))
            .groupBy("signup_id", "brand_name", "brand_domain", "signup_status")
            .agg(F.sum("_n").alias("_matches"), F.min("_first").alias("_first"), F.max("_last").alias("_last")))


def apply_receipts(signups: DataFrame, totals: DataFrame) -> DataFrame:
    """The next signups snapshot: counters, first and last receipt, and status updated."""
    keys = ["signup_id", "brand_name", "brand_domain", "signup_status"]
    t = totals.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_matches", "_first", "_last")
    cond = None
    for k in keys:
        c = signups[k].eqNullSafe(t[f"_k_{k}"])
        cond = c if cond is None else cond & c
    joined = signups.join(t, cond, "left")
    hit = F.col("_matches").isNotNull()
    out = joined.select(
        *[c for c in signups.columns if c not in ("total_emails_received", "first_email_received",
                                                   "last_email_received", "signup_status")],
        F.when(hit, F.coalesce("total_emails_received", F.lit(0)) + F.col("_matches"))
        .otherwise(F.col("total_emails_received")).cast("long").alias("total_emails_received"),
        F.when(hit, F.coalesce("first_email_received", "_first")).otherwise(F.col("first_email_received"))
        .alias("first_email_received"),
        F.when(hit, F.col("_last")).otherwise(F.col("last_email_received")).alias("last_email_received"),
        F.when(hit, F.lit("receiving")).otherwise(F.col("signup_status")).alias("signup_status"))
    return out.select(*signups.columns)


def refresh_signup_receipts(signups: DataFrame, emails: DataFrame, legacy: DataFrame) -> DataFrame:
    """Every signup row with its receipt counters brought up to date from all of ``emails``."""
    return apply_receipts(signups, receipt_totals(signups, email_brands(emails, legacy)))


# --- tiered domain matching ---------------------------------------------------

def _proper_suffixes(domain: Column) -> Column:
    """``a.b.c`` gives ``[b.c, c]``."""
    labels = F.split(domain, r"\.")
    n = F.size(labels)
    return F.transform(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                       lambda i: F.when(i <= n, F.array_join(F.slice(labels, i, n), ".")))


def _root(domain: Column) -> Column:
    labels = F.split(domain, r"\.")
    return F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")


TIERS = ("exact", "subdomain", "root_domain")


def match_domains_tiered(emails: DataFrame, signup_list: DataFrame) -> DataFrame:
    """Best tier per email: exact, subdomain (either way), root_domain (same last two labels), no_match.

    Within a tier the earliest list entry wins.  Every candidate key side is
    reduced to one winning entry per key before joining, so popular
    suffixes like ``com`` or ``co.uk`` never fan out; matching runs over
    distinct sender domains and is joined back to the emails at the end.
    """
    listed = (signup_list.filter(F.col("domain").isNotNull() & (strip(F.col("domain")) != ""))
              .select(domain_compare("domain").alias("entry"), "domain", "brand_name"))
    listed = global_row_number(listed, [F.col("domain"), F.col("brand_name")], "_pos")
    best = lambda df, key: df.groupBy(key).agg(F.min(F.struct("_pos", "entry")).alias("_w"))
    exact = best(listed.withColumn("_key", F.col("entry")), "_key")
    sub_of_entry = exact  # sender is a subdomain of the entry: entry equals a proper suffix of sender
    entry_subs = best(listed.select("_pos", "entry", F.explode(_proper_suffixes(F.col("entry"))).alias("_key"))
                      .filter(F.col("_key").isNotNull()), "_key")
    roots = best(listed.withColumn("_key", _root(F.col("entry"))), "_key")
    senders = emails.select("sender_domain").filter(F.col("sender_domain").isNotNull()).distinct()
    cands = [
        senders.withColumn("_key", F.col("sender_domain")).join(exact, "_key")
        .select("sender_domain", F.lit(1).alias("_tier"), "_w"),
        senders.select("sender_domain", F.explode(_proper_suffixes(F.col("sender_domain"))).alias("_key"))
        .join(sub_of_entry, "_key").select("sender_domain", F.lit(2).alias("_tier"), "_w"),
        senders.withColumn("_key", F.col("sender_domain")).join(entry_subs, "_key")
        .select("sender_domain", F.lit(2).alias("_tier"), "_w"),
        senders.withColumn("_key", _root(F.col("sender_domain"))).join(roots, "_key")
        .select("sender_domain", F.lit(3).alias("_tier"), "_w"),
    ]
    found = cands[0]
    for c in cands[1:]:
        found = found.unionByName(c)
    winners = (found.groupBy("sender_domain")
               .agg(F.min(F.struct("_tier", F.col("_w._pos").alias("_pos"), F.col("_w.entry").alias("entry")))
                    .alias("_b"))
               .select("sender_domain", F.col("_b._tier").alias("_tier"), F.col("_b.entry").alias("matched_domain")))
    tier = F.get(F.array(*[F.lit(t) for t in TIERS]), F.col("_tier") - 1)
    return (emails.filter(F.col("sender_domain").isNotNull()).select("email_id", "sender_domain")
            .join(winners, "sender_domain", "left")
            .select("email_id", "sender_domain", F.coalesce(tier, F.lit("no_match")).alias("tier"),
                    "matched_domain"))


def domain_match_rates(matches: DataFrame) -> DataFrame:
    """Exact, potential and unmatched counts with exact and combined percent."""
    tier = F.col("tier")
    counts = matches.agg(F.count(F.lit(1)).alias("total"), F.count_if(tier == "exact").alias("exact"),
                         F.count_if(tier.isin("subdomain", "root_domain")).alias("potential"),
                         F.count_if(tier == "no_match").alias("unmatched"))
    rate = lambda c: F.coalesce(F.round(F.try_divide(c * 100.0, F.col("total")), 1), F.lit(0.0))
    return counts.select("total", "exact", "potential", "unmatched", rate(F.col("exact")).alias("exact_pct"),
                         rate(F.col("exact") + F.col("potential")).alias("combined_pct"))


# --- mail after a signup ------------------------------------------------------

def _plain_domain(domain: Column) -> Column:
    return F.regexp_replace(F.lower(strip(domain)), r"^www\.", "")


def signup_mail_series(signups: DataFrame, emails: DataFrame, annotations: DataFrame) -> DataFrame:
    """Every message that a signup's brand sent to its address from the signup on, numbered in order.

    A message is one row per ``email_id`` (its newest export) and counts once,
    by however many domains it matches.  Messages are numbered inside each day and
    days by running totals, so a signup with any amount of mail is spread over
    tasks.  ``annotations`` holds email_id and flow_vs_campaign.
    """
    senders = F.array_append(F.coalesce("expected_sender_domains", F.array().cast("array<string>")), F.col("brand_domain"))
    watched = signups.select("signup_id", F.lower(strip("signup_email")).alias("_address"),
                             F.explode(F.array_distinct(F.transform(senders, _plain_domain))).alias("_domain")).distinct()
    starts = signups.groupBy("signup_id").agg(F.min("signup_date").alias("_start")).filter("_start is not null")
    mail = latest_rows(emails.select("email_id", "processed_at", "mailbox_email", "sender_domain", "subject", "date_received"))
    mail = mail.filter(F.col("date_received").isNotNull()).select(
        "email_id", "subject", "date_received", F.lower(strip("mailbox_email")).alias("_address"),
        _plain_domain(F.col("sender_domain")).alias("_domain"))
    found = (mail.join(watched.join(starts, "signup_id"), ["_address", "_domain"])
             .filter("date_received >= _start")
             .select("signup_id", "email_id", "subject", "date_received", "_start").distinct()
             .withColumn("_day", F.to_date("date_received")))
    before = Window.partitionBy("signup_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (found.groupBy("signup_id", "_day").agg(F.count(F.lit(1)).alias("_n"))
            .select("signup_id", "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("signup_id", "_day").orderBy("date_received", "email_id"))
    waited = F.floor((F.unix_micros("date_received") - F.unix_micros("_start")) / F.lit(86_400_000_000))
    return (found.withColumn("_place", place).join(days, ["signup_id", "_day"]).join(annotations, "email_id", "left")
            .select("signup_id", (F.col("_before") + F.col("_place")).cast("long").alias("step"), "email_id", "subject",
                    "date_received", waited.cast("long").alias("days"), "flow_vs_campaign"))


def append_signups(signups: DataFrame, accepted: DataFrame) -> DataFrame:
    """``signups`` plus one row for each id of ``accepted`` that it doesn't have yet.

    Of several rows with a new id the one with the smallest brand name, then the
    smallest notes (NULL last) is added.
    """
    known = signups.select("signup_id").distinct()
    fields = [c for c in signups.columns if c != "signup_id"]
    order = F.struct("brand_name", F.col("notes").isNull(), "notes")
    added = (accepted.join(known, "signup_id", "left_anti")
             .groupBy("signup_id").agg(F.min_by(F.struct(*fields), order).alias("_s")).select("signup_id", "_s.*"))
    return signups.unionByName(added.select(*signups.columns))


def verify_signup_mail(attempts: DataFrame, emails: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Whether each signup reported as successful brought mail from the store to the address used.

    Mail counts when its sender domain is the store's or lies under it and it came
    within ``days`` days of the first report.  Each message is looked up by every
    parent of its sender domain, so the join has plain equal keys.  Without mail a
    signup is ``waiting`` until its days are over, then ``silent``.
    """
    window = F.expr(f"INTERVAL {int(days)} DAYS")
    claims = (attempts.filter("success").select(domain_key("domain").alias("domain"),
                                                F.lower(strip("email_used")).alias("address"), "signup_timestamp")
              .filter("domain != '' and address != ''")
              .groupBy("domain", "address").agg(F.min("signup_timestamp").alias("claimed_at")))
    mail = emails.select("email_id", "date_received", F.lower(strip("mailbox_email")).alias("address"),
                         F.explode(domain_suffixes(F.lower(strip("sender_domain")))).alias("domain"))
    found = (mail.join(claims, ["domain", "address"])
             .filter((F.col("date_received") >= F.col("claimed_at")) & (F.col("date_received") < F.col("claimed_at") + window))
             .groupBy("domain", "address")
             .agg(F.countDistinct("email_id").alias("messages"), F.min("date_received").alias("first_mail_at")))
    verdict = (F.when(F.col("messages") > 0, "confirmed")
               .when(F.col("claimed_at") + window > F.lit(as_of).cast("timestamp"), "waiting").otherwise("silent"))
    return (claims.join(found, ["domain", "address"], "left")
            .select("domain", "address", "claimed_at", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
                    "first_mail_at", verdict.alias("verdict")))
