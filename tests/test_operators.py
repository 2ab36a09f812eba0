"""Operators on small hand-built rows, including the awkward cases each one must handle.

All addresses, domains and messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mailfold.functions import rules
from mailfold.functions.domains import display_brand, domain_brand, domain_compare, domain_key, domain_site
from mailfold.functions.ranking import global_row_number
from mailfold.functions.text import title_case
from mailfold.operators import (activity, attempts, brands, campaigns, classify, links, mailbox, revenue,
                                signups, stores)
from mailfold.operators.campaigns import repair_one


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_title_case_matches_python(spark):
    words = ["blue-fox", "4ocean", "acme", "o'neil shop", "ÉTÉ été", "x_y"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = dict(rows(df.select("w", title_case(F.col("w")).alias("t")), "w", "t"))
    assert got == {w: w.title() for w in words}


def test_display_brand(spark):
    df = spark.createDataFrame([(d,) for d in ["blue-fox.com", "us.acme.com", "mail.acme.com", "mailroom.com",
                                               "www.-x-.com"]], "d string")
    got = dict(rows(df.select("d", display_brand(F.col("d")).alias("b")), "d", "b"))
    assert got == {"blue-fox.com": "Blue-Fox", "us.acme.com": "Us", "mail.acme.com": None,
                   "mailroom.com": "Room", "www.-x-.com": "X"}


def test_domain_brand(spark):
    df = spark.createDataFrame([(d,) for d in ["mail.acme.com", "shop.acme.com", "acme.de", "ab.com"]], "d string")
    got = dict(rows(df.select("d", domain_brand(F.col("d")).alias("b")), "d", "b"))
    assert got == {"mail.acme.com": "Acme", "shop.acme.com": "Shop", "acme.de": "Acme", "ab.com": None}


def test_domain_keys(spark):
    df = spark.createDataFrame([("HTTPS://www.Acme.com//",)], "d string")
    r = df.select(domain_key("d").alias("k"), domain_compare("d").alias("c"), domain_site("d").alias("s")).first()
    assert (r.k, r.c, r.s) == ("acme.com/", "acme.com", "https://acme.com")


def test_normalize_brand(spark):
    df = spark.createDataFrame([("Acme, Inc",), ("Acme Inc.",), ("  Café  Co",), (None,), ("   ",)], "brand_name string")
    got = [r.normalized for r in signups.normalize_brand_names(df).collect()]
    assert got == ["acme", "acme inc", "café", None, ""]


def _stores(spark, data):
    return spark.createDataFrame(data, "store_id string, platform_domain string, estimated_sales_yearly long")


def test_revenue_bands_and_fan_out(spark):
    shops = _stores(spark, [("a.com", "a.com", 1000), ("b.com", "b.com", 4000)])
    mail = spark.createDataFrame([("x@a.com", "a.com"), ("y@www.a.com", "www.a.com"), ("z@b.com", "b.com")],
                                 "sender_email string, sender_domain string")
    report = revenue.revenue_band_report(shops, mail).first()
    assert (report.stores, report.avg_revenue) == (2, 20.0)
    summary = revenue.revenue_band_summary(shops, mail).first()
    assert (summary.stores, summary.avg_revenue) == (2, 25.0)


def test_band_edges(spark):
    shops = _stores(spark, [("a", "a", 9_999_999), ("b", "b", 10_000_000), ("c", "c", 5_000_000_000), ("d", "d", 0)])
    got = dict(rows(revenue.band_revenue(shops), "store_id", "band_order"))
    assert got == {"a": 1, "b": 2, "c": 7}


def test_uncovered_store_with_only_confirm_mail(spark):
    shops = spark.createDataFrame([("a.com",), ("b.com",), ("test.com",)], "store_id string")
    mail = spark.createDataFrame([("a.com", "Confirm now"), ("b.com", "Sale")], "sender_domain string, subject string")
    tried = spark.createDataFrame([("https://zzz.com",)], "domain string")
    got = sorted(r.store_id for r in stores.uncovered_stores(shops, mail, tried).collect())
    assert got == ["a.com"]


def test_tiered_matching(spark):
    mail = spark.createDataFrame([("1", "a.com"), ("2", "m.a.com"), ("3", "y.b.com"), ("4", "c.com")],
                                 "email_id string, sender_domain string")
    listing = spark.createDataFrame([("A", "a.com"), ("B", "x.b.com")], "brand_name string, domain string")
    got = dict(rows(signups.match_domains_tiered(mail, listing), "email_id", "tier"))
    assert got == {"1": "exact", "2": "subdomain", "3": "root_domain", "4": "no_match"}


def test_upper_median(spark):
    mail = spark.createDataFrame([("d1",)] * 1 + [("d2",)] * 2 + [("d3",)] * 5 + [("d4",)] * 9, "sender_domain string")
    r = brands.brand_volume_distribution(mail).first()
    assert (r.brands, r.emails, r.median, r.max, r.one, r.two_to_five, r.six_to_ten) == (4, 17, 5, 9, 1, 2, 1)


def test_failure_share_counts_null_errors(spark):
    t = dt.datetime(2024, 1, 1)
    data = [("a", False, "x", t, "Shoes"), ("b", False, "x", t, None), ("c", False, "x", t, "Bags"),
            ("d", False, None, t, None), ("e", True, None, t, None)]
    df = spark.createDataFrame(data, "domain string, success boolean, error_message string, "
                                     "signup_timestamp timestamp, industry string")
    r = attempts.failure_analysis(df).collect()
    assert len(r) == 1 and r[0].pct == 75.0 and r[0].industries == "Bags, Shoes"


def test_campaign_page_keeps_older_duplicate_when_newest_filtered(spark):
    t1, t2 = dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 2)
    mart = spark.createDataFrame(
        [("old", "Acme", "acme.com", "Sale", t1, "sale", "Basic", "u1"),
         ("new", "Acme", "acme.com", "Sale", t2, "other", "Basic", "u2")],
        "email_id string, brand string, sender_domain string, subject string, date_received timestamp, "
        "campaign_theme string, design_level string, screenshot_url string")
    page = campaigns.campaign_page(mart, "2024-07-01 00:00:00", theme="sale")
    assert [r.email_id for r in page.collect()] == ["old"]


def test_upsert_overwrites_with_nulls_and_keeps_created(spark):
    t0, now = dt.datetime(2024, 1, 1), "2024-07-01 00:00:00"
    target = spark.createDataFrame([("1", "x", t0, t0), ("2", "y", t0, t0)],
                                   "email_id string, theme string, created_at timestamp, updated_at timestamp")
    source = spark.createDataFrame([("1", None), ("3", "z")], "email_id string, theme string")
    got = {r.email_id: (r.theme, r.created_at, r.updated_at) for r in campaigns.upsert(target, source, "email_id", now).collect()}
    stamp = dt.datetime(2024, 7, 1)
    assert got == {"1": (None, t0, stamp), "2": ("y", t0, t0), "3": ("z", stamp, stamp)}


def test_repair_cases():
    assert repair_one('{"a":1,}') == ("repaired", '{"a":1}')
    assert repair_one('{"a":{"b":1') == ("repaired", '{"a":{"b":1}}')
    assert repair_one('{"a":"x') == ("repaired", '{"a":"x"}')
    assert repair_one('```json\n{"a":[1,2]}\n```') == ("repaired", '{"a":[1,2]}')
    assert repair_one('{"a":1}') == ("ok", '{"a":1}')
    assert repair_one("I could not analyse this image.")[0] == "failed"
    assert repair_one(None) == ("missing", None)


def test_attribute_types_fail_alone(spark):
    df = spark.createDataFrame([("1", '{"emotional_tone": ["a", "b"], "num_products_featured": "many", '
                                      '"campaign_theme": "sale", "image_vs_text_ratio": 0}'),
                                ("2", '{"campaign_theme": "x"} trailing prose'), ("3", None)],
                               "email_id string, gpt_analysis string")
    got = {r.email_id: r for r in campaigns.extract_campaign_attributes(df).collect()}
    one = got["1"]
    assert (one.emotional_tone, one.num_products_featured, one.campaign_theme, one.image_vs_text_ratio) == \
        (None, None, "sale", 0.0)
    assert got["2"].campaign_theme is None and got["3"].campaign_theme is None


def test_present_campaign_discount_and_revenue(spark):
    mart = spark.createDataFrame(
        [("1", None, "d.com", None, None, None, None, None, None, None, None, "20% off", 120_000_000),
         ("2", "", "", "s", None, None, None, None, None, 0.0, None, "up to 20%", 3_500_000),
         ("3", "B", "d.com", "s", None, None, None, None, None, None, None, None, 12_345)],
        "email_id string, brand string, sender_domain string, subject string, date_received timestamp, "
        "campaign_theme string, design_level string, emotional_tone string, flow_vs_campaign string, "
        "image_vs_text_ratio double, num_products_featured long, discount_percent string, estimated_revenue long")
    got = {r.email_id: r for r in campaigns.present_campaigns(mart).collect()}
    assert (got["1"].brand, got["1"].discount, got["1"].revenue_label, got["1"].subject) == ("d.com", 20, "$1.2M", "No Subject")
    assert (got["2"].brand, got["2"].discount, got["2"].revenue_label, got["2"].image_vs_text_ratio) == ("Unknown", None, "$35K", 0.0)
    assert got["3"].revenue_label == "$123"


def test_noise_flags(spark):
    df = spark.createDataFrame([("1", "Re: hi", "a@b.com"), ("2", "AAAAA BBBBB CCCCC", "a@b.com"),
                                ("3", "AAAAA BBBBB", "a@b.com"), ("4", "hello", "auto-reply@x.com"),
                                ("5", "Order | ABC123 DEF456", "a@b.com")],
                               "email_id string, subject string, sender_email string")
    got = dict(rows(classify.flag_noise(df), "email_id", "exclusion_reason"))
    assert got == {"1": "reply", "2": "code_run", "3": None, "4": "robot", "5": "pipe_codes"}


def test_gate_rejects_code_subjects(spark):
    df = spark.createDataFrame([("1", "Big CLEARANCE", "news@shop.com", "")], "email_id string, subject string, "
                               "sender_email string, text_content string")
    assert classify.gate_marketing(df).first().is_marketing is False
    gate = classify.ingest_gate(F.col("sender_email"), F.col("subject"), F.col("text_content"), check_codes=False)
    assert df.select(gate.alias("g")).first().g is True


def test_marketing_score_and_cold_mail(spark):
    df = spark.createDataFrame([("1", "unsubscribe", None, "noreply@a.com", "x"),
                                ("2", "hi sam, quick question", None, "a@b.com", ""),
                                ("3", "sushi bar", "<p>Partnership</p>", "No-reply@b.com", "quick question"),
                                ("4", "", None, "no-reply@b.com", "hi sam, following up")],
                               "email_id string, text_content string, html_content string, sender_email string, subject string")
    assert classify.score_marketing(df).filter("email_id = '1'").first().score == 9
    cold = classify.categorize_emails(df).filter("email_id = '2'").first()
    assert (cold.cold_score, cold.category) == (2, "cold_email")
    others = {r.email_id: (r.cold_score, r.category) for r in classify.categorize_emails(df).collect()}
    assert (others["3"], others["4"]) == ((1, "cold_email"), (0, "marketing"))


def test_greetings_are_whole_words_and_tried_at_one_letter(spark):
    texts = ["hi sam", "Well, HELLO\u00a0\u00c9lodie", "-hi\n7", "hi", "hi!", "hi - sam", "sushi bar", "\u00e9hi sam", "_hello sam", None]
    df = spark.createDataFrame([(str(i), t, None, None) for i, t in enumerate(texts)],
                               "email_id string, text_content string, html_content string, sender_email string")
    got = {r.email_id: r.cold_score for r in classify.categorize_emails(df).collect()}
    assert [got[str(i)] for i in range(len(texts))] == [1, 1, 1, 0, 0, 0, 0, 0, 0, 0]
    assert rules.GREETING.startswith("h")


def test_links_and_anchor_text(spark):
    html = ('<a href="https://x.com/p"><img src="i.png"></a><a href="#top">top</a>'
            '<A HREF="https://t.example/click?utm_=1"> Shop </A><a href="https://x.com/p">Later</a>')
    df = spark.createDataFrame([("1", html)], "email_id string, html_content string")
    got = rows(links.extract_links(df), "position", "url", "text", "host", "is_tracking")
    assert got == [(0, "https://x.com/p", "Later", "x.com", False),
                   (1, "https://t.example/click?utm_=1", "Shop", "t.example", True),
                   (2, "https://x.com/p", "Later", "x.com", False)]


def test_content_links_order(spark):
    df = spark.createDataFrame([("1", '<a href="https://other.com/a">', "see https://acme.com/deal). and "
                                 "https://acme.com/unsubscribe", "acme.com")],
                               "email_id string, html_content string, text_content string, sender_domain string")
    got = rows(links.content_links(df), "rank", "url")
    assert got == [(0, "https://acme.com/deal"), (1, "https://other.com/a")]


def test_gap_analysis_pairs(spark):
    t = dt.datetime(2024, 6, 1)
    signup_rows = spark.createDataFrame(
        [("s1", "Acme", "acme.com", t, 0), ("s2", "Nobody", "nobody.com", t, 3), ("s3", "Quiet", "quiet.com", t, 0)],
        "signup_id string, brand_name string, brand_domain string, signup_date timestamp, total_emails_received long")
    legacy = spark.createDataFrame([("Acme", "acme.com", t), ("Other", "other.com", t)],
                                   "brand_name string, sender_domain string, processing_timestamp timestamp")
    got = sorted(rows(signups.gap_analysis(signup_rows, legacy, "2024-07-01 00:00:00"), "category", "signup_id",
                      "sender_domain"), key=str)
    assert got == sorted([("matched", "s1", "acme.com"), ("no_emails_received", "s3", None),
                          ("emails_not_in_analysis", None, "other.com")], key=str)


def test_activity_due_boundary(spark):
    now = "2024-07-01 00:00:00"
    mail = spark.createDataFrame([("a.com",), ("b.com",), ("c.com",)], "sender_domain string")
    state = spark.createDataFrame(
        [("a.com", "engagement", dt.datetime(2024, 6, 24)), ("b.com", "engagement", dt.datetime(2024, 6, 24, 1))],
        "brand_domain string, engagement_type string, last_activity timestamp").withColumn(
        "email_ids", F.array().cast("array<string>"))
    confirms = spark.createDataFrame([], "sender_domain string, email_id string")
    got = dict(rows(activity.activity_due(mail, state, confirms, now), "sender_domain", "due"))
    assert got == {"a.com": True, "b.com": False, "c.com": True}


def test_global_row_number_matches_window(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("n"), F.col("id").cast("string").alias("k"))
    ranked = global_row_number(df.repartition(7), [F.col("n").desc(), F.col("k")])
    got = [(r.n, r.k, r["rank"]) for r in ranked.orderBy("rank").collect()]
    expected = sorted([(r.n, r.k) for r in df.collect()], key=lambda x: (-x[0], x[1]))
    assert [(n, k) for n, k, _ in got] == expected
    assert [rk for _, _, rk in got] == list(range(1, 5001))


def test_first_seen_and_recent_per_mailbox(spark):
    t = dt.datetime(2024, 1, 1)
    mail = spark.createDataFrame([("e2", "m2", t, "s", None, "d"), ("e1", "m1", t, "s", None, "d")],
                                 "email_id string, mailbox_email string, processed_at timestamp, sender_email string, "
                                 "subject string, date_sent string")
    r = mailbox.first_seen(mail).first()
    assert (r.email_id, r.mailbox_email, r.copies) == ("e1", "m1", 2)
    raw = spark.createDataFrame([("m", "INBOX", 1), ("m", "INBOX", 2), ("m", "INBOX", 2)],
                                "mailbox_email string, folder string, seq long")
    assert rows(mailbox.recent_per_mailbox(raw, 1), "seq", "recency") == [(2, 1)]
