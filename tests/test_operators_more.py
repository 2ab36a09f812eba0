"""More operators on small hand-built rows. All domains, addresses and log lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mailfold.operators import attempts, mailbox, pages, signups, stores
from mailfold.sources import attempt_logs
from mailfold.sources.tables import Tables


def test_attempt_log_parsing_and_insert_only_merge(spark):
    ok = "runs/1/successful_signups.jsonl"
    bad = "runs/1/failed_signups.jsonl"
    lines = [
        (ok, 1, '{"timestamp": "2024-01-01T10:00:00.900Z", "domain": "https://www.Acme.com/", "email": "a@x.io", "batch": 3}'),
        (ok, 2, '{"timestamp": "2024-01-01T09:00:00Z", "domain": "acme.com", "email": "b@x.io", "batchNumber": 1}'),
        (bad, 1, '{"timestamp": "2024-01-02T00:00:00Z", "domain": "shop.io", "reason": "navigation_timeout", '
                 '"error": "Timeout 30000ms exceeded.", "details": "no email input"}'),
        (bad, 2, '{"timestamp": "not a time", "domain": "shop.io", "reason": "x"}'),
        (bad, 3, '{"timestamp": "2024-01-03T00:00:00Z", "domain": "   "}'),
        (bad, 4, '{"timestamp": "2024-01-03T00:00:00Z", "domain": "cut.io"'),
    ]
    logs = spark.createDataFrame(lines, "source_file string, line_no long, line string")
    parsed = attempt_logs.parse_attempt_logs(logs)
    assert parsed.count() == 3
    first = attempt_logs.first_per_domain_outcome(parsed)
    got = {(r.domain, r.success): (r.email_used, r.signup_timestamp, r.error_message, r.batch_id) for r in first.collect()}
    assert got == {("acme.com", True): ("b@x.io", dt.datetime(2024, 1, 1, 9), None, "1"),
                   ("shop.io", False): (None, dt.datetime(2024, 1, 2), "navigation_timeout", None)}
    assert sorted(r.problem for r in attempt_logs.unparsable_lines(logs).collect()) == \
        ["bad timestamp", "no domain", "not a JSON object"]
    existing = spark.createDataFrame([("acme.com", True, None, dt.datetime(2024, 1, 1, 9), None, None)] * 2,
                                     "domain string, success boolean, email_used string, signup_timestamp timestamp, "
                                     "error_message string, batch_id string")
    merged = attempts.merge_attempts(existing, first.select(*attempt_logs.ATTEMPT_COLUMNS))
    assert merged.count() == 3
    errors = {r.domain: (r.error_type, r.family) for r in attempts.classify_errors(parsed).collect()}
    assert errors == {"shop.io": ("navigation_timeout", "other")}
    triage = attempts.triage_failures(parsed).first()
    assert (triage.domain, triage.failures, triage.retryable, triage.last_reason) == ("shop.io", 1, True, "navigation_timeout")


def test_page_signals(spark):
    html = ('<form id="nl" class="newsletter-popup"><input type="email" name="EMAIL"><input type=text name=first>'
            '<input type="submit"></form><button>Go</button> Powered by Klaviyo and Shopify captcha')
    page = spark.createDataFrame([("a.com", "https://a.com/", dt.datetime(2024, 1, 1), html),
                                  ("b.com", "https://b.com/", dt.datetime(2024, 1, 1), "<p>hello</p>")],
                                 "domain string, url string, fetched_at timestamp, html string")
    got = {r.domain: r for r in pages.page_signals(page).collect()}
    a = got["a.com"]
    assert (a.forms, a.email_inputs, a.text_inputs, a.buttons, a.platforms, a.has_captcha, a.status) == \
        (1, 1, 1, 2, ["klaviyo", "shopify"], True, "forms_found")
    assert got["b.com"].status == "no_forms_found"
    inputs = pages.page_form_inputs(page).collect()
    assert [(r.domain, r.type, r.name, r.placement) for r in inputs] == [("a.com", "email", "EMAIL", "popup")]


def test_register_and_normalize_signups(spark):
    sheet = spark.createDataFrame(
        [("Acme", " acme.com ", "me@x.io", "2024-06-01", None), ("Bolt", "bolt.io", "me@x.io", "06/02/2024", "n"),
         ("  ", "c.com", "me@x.io", "2024-06-01", None), ("Dot", "d.com", "me@x.io", "soon", None)],
        "brand_name string, domain string, signup_email string, signup_date string, notes string")
    rows = {r.brand_name: r for r in signups.register_signups(sheet, "2024-07-01 00:00:00").collect()}
    assert rows["Acme"].signup_id == "acme.com_me@x.io_20240601" and rows["Acme"].rejection is None
    assert rows["Bolt"].signup_date == dt.datetime(2024, 6, 2)
    assert rows[""].rejection == "missing brand_name"
    assert rows["Dot"].signup_date == dt.datetime(2024, 7, 1)
    domains = spark.createDataFrame([("HTTPS://www.Acme.com//",), ("",), ("acme.com",), ("www.b.com",),
                                     ("http://www.c.com",)], "domain string")
    got = [(r.key, r.compare, r.site, r.url, r.key_status) for r in signups.normalize_domains(domains).collect()]
    assert got == [("acme.com/", "acme.com", "https://acme.com", "HTTPS://Acme.com//", "CHANGED"),
                   ("", "", "", "", "NO_CHANGE"), ("acme.com", "acme.com", "https://acme.com", "https://acme.com",
                                                    "NO_CHANGE"),
                   ("b.com", "b.com", "https://b.com", "https://b.com", "CHANGED"),
                   ("c.com", "c.com", "https://c.com", "http://c.com", "CHANGED")]


def test_compare_signups_prefers_smallest_sender(spark):
    t = dt.datetime(2024, 1, 1)
    legacy = spark.createDataFrame([("Acme", "acme.com", t)] * 3 + [("Acme", "acme.co.uk", t)] + [("Zed", "zed.com", t)],
                                   "brand_name string, sender_domain string, processing_timestamp timestamp")
    legacy = legacy.withColumn("design_quality_score", F.lit(None).cast("long")).withColumn(
        "professional_score", F.lit(None).cast("long"))
    sheet = spark.createDataFrame([("ACME Inc", "www.acme.com"), ("Nope", "nope.com")], "brand_name string, domain string")
    def order(row):
        return tuple((v is None, v or "") for v in row)
    got = sorted(((r.signup_brand, r.match_type, r.profile_domain) for r in
                  signups.compare_signups(sheet, legacy).collect()), key=order)
    assert got == sorted([("ACME Inc", "brand", "acme.co.uk"), ("Nope", "none", None), (None, "untracked", "zed.com")],
                         key=order)


def test_receipts_count_both_way_matches_once(spark):
    t = dt.datetime(2024, 2, 1)
    sign = spark.createDataFrame(
        [("s1", "Acme", "acme.com", None, 1, None, "pending"), ("s2", "Acme", "acme.com", None, 0, None, "inactive")],
        "signup_id string, brand_name string, brand_domain string, first_email_received timestamp, "
        "total_emails_received long, last_email_received timestamp, signup_status string")
    mail = spark.createDataFrame([("a@acme.com", "Hi", "acme.com", t), ("b@mail.acme.com", "Yo", "mail.acme.com", t)],
                                 "sender_email string, subject string, sender_domain string, processed_at timestamp")
    legacy = spark.createDataFrame([], "sender_email string, subject string, brand_name string")
    got = {r.signup_id: (r.total_emails_received, r.signup_status) for r in
           signups.refresh_signup_receipts(sign, mail, legacy).collect()}
    assert got == {"s1": (3, "receiving"), "s2": (0, "inactive")}


def test_sketch_counts_are_exact_for_small_groups(spark, data_root):
    emails = Tables(spark, os.path.join(data_root, "sf0.1")).emails
    approx = mailbox.approx_daily_senders(emails)
    exact = (emails.groupBy(F.to_date("processed_at").alias("day"), "mailbox_email")
             .agg(F.countDistinct(F.lower("sender_email")).alias("s"), F.countDistinct("sender_domain").alias("d")))
    joined = approx.join(exact, ["day", "mailbox_email"])
    assert joined.filter((F.col("s") <= 100) & (F.col("senders") != F.col("s"))).count() == 0
    assert joined.filter((F.col("d") <= 100) & (F.col("domains") != F.col("d"))).count() == 0


def test_top_stores_ranks_and_sample_is_repeatable(spark):
    shops = spark.createDataFrame([(f"s{i:03d}.com", f"M{i}", (i % 7) * 100) for i in range(60)],
                                  "store_id string, merchant_name string, estimated_sales_yearly long")
    top = stores.top_stores_by_sales(shops, 5).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert [r.store_id for r in top] == ["s006.com", "s013.com", "s020.com", "s027.com", "s034.com"]
    first = [r.store_id for r in stores.sample_rows(shops.select("store_id"), "store_id", 10, 7).collect()]
    again = [r.store_id for r in stores.sample_rows(shops.select("store_id"), "store_id", 10, 7).collect()]
    assert len(set(first)) == 10 and sorted(first) == sorted(again)


def test_catalogue_columns_match_full_build_and_prune_the_scan(spark, sf001):
    from mailfold.sources.tables import read_table
    docs = read_table(spark, sf001, "store_docs")
    full = stores.flatten_stores(docs)
    for cols in [("store_id",), ("store_id", "platform_domain", "merchant_name", "estimated_sales_yearly"),
                 ("email", "klaviyo_active", "klaviyo_installed_at", "store_id"), stores.CATALOGUE_COLUMNS]:
        narrow = stores.flatten_stores(docs, columns=cols)
        assert narrow.columns == list(cols)
        assert sorted(map(tuple, narrow.collect()), key=repr) == sorted(map(tuple, full.select(*cols).collect()), key=repr)
    plan = stores.flatten_stores(docs, columns=("store_id", "merchant_name"))._jdf.queryExecution().executedPlan().toString()
    assert "about_us" not in plan and "technologies" not in plan
    with pytest.raises(ValueError):
        stores.flatten_stores(docs, columns=("store_id", "no_such_column"))
