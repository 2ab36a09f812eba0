"""Message decoding, page attributes and annotation repair on hand-written odd input, made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa

from mailfold.operators import campaigns, classify, links, pages


def test_quoted_links_end_at_their_own_quote(spark):
    html = """<a class="x" href="https://a.com/o'neil?x=1">One</a><a href='https://b.com/"q"'>Two</a><abbr href="">z</abbr>"""
    df = spark.createDataFrame([("1", html, None, "a.com")],
                               "email_id string, html_content string, text_content string, sender_domain string")
    assert [(r.url, r.text) for r in links.extract_links(df).orderBy("position").collect()] == [
        ("https://a.com/o'neil?x=1", "One"), ('https://b.com/"q"', "Two"), ("", "Unknown")]
    assert [r.url for r in links.content_links(df).orderBy("rank").collect()] == ["https://a.com/o'neil?x=1", 'https://b.com/"q"']


def test_only_whole_attribute_names_count(spark):
    html = '<form><input data-type="email" type="text" data-name="email"><input data-type="x" type="email"></form>'
    page = spark.createDataFrame([("a.com", "https://a.com", None, 200, html)],
                                 "domain string, url string, fetched_at timestamp, http_status long, html string")
    row = pages.page_signals(page).first()
    assert row.email_inputs == 1


def test_annotations_cut_anywhere_are_repaired_or_failed(spark):
    texts = ['{"a":"sale \\ud83d', '{"a":' * 100000, '{"a": 1,}']
    table = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "email_id string, gpt_analysis string")
    rows = campaigns.repair_annotations(table).orderBy("email_id").collect()
    assert [r.parse_status for r in rows] == ["repaired", "failed", "repaired"]
    assert json.loads(rows[0].annotation) == {"a": "sale ?"}


def test_body_scans_do_not_shuffle(spark, sf001):
    emails = spark.read.parquet(f"{sf001}/emails.parquet")
    for scan in (classify.score_marketing, links.extract_links):
        plan = scan(emails)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan


def test_profiles_look_for_each_term_once(spark):
    mail = spark.createDataFrame([], "email_id string, text_content string, html_content string, sender_email string")
    plan = classify.compare_marketing_profiles(mail)._jdf.queryExecution().analyzed().toString()
    assert plan.count(", trending)") == plan.count(", shop now)") == 1
