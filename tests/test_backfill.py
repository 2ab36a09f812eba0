"""Backfill loaders: header-only exports, attempt dumps and saved annotation results.

Addresses, subjects and model answers written here by hand are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import tempfile

from pyspark.sql import functions as F

from mailfold.operators import backfill
from mailfold.sources import files
from mailfold.sources.tables import read_table

AS_OF = "2024-07-01 00:00:00"


def test_date_header_parser_agrees_with_stored_receive_times(spark, sf001):
    emails = read_table(spark, sf001, "emails").filter(F.col("date_received").isNotNull())
    mismatched = emails.filter(~backfill.parse_date_header(F.col("date_sent")).eqNullSafe(F.col("date_received")))
    assert emails.count() > 0
    assert mismatched.select("date_sent", "date_received").limit(5).collect() == []


def test_date_header_forms(spark):
    values = ["Mon, 10 Jun 2024 03:22:08 +0000 (UTC)", "25 Mar 2024 18:13:06 -0500", "Tue, 2 Jan 2024 09:05 +0100",
              "2024-05-01T10:00:00", "yesterday", None]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r.t for r in df.select(backfill.parse_date_header(F.col("d")).alias("t")).collect()]
    assert got == [dt.datetime(2024, 6, 10, 3, 22, 8), dt.datetime(2024, 3, 25, 23, 13, 6),
                   dt.datetime(2024, 1, 2, 8, 5), dt.datetime(2024, 5, 1, 10, 0), None, None]


def test_upgrade_legacy_emails(spark):
    rows = [("box@x.io", "news@mail.acme.com", "mail.acme.com", "Sale", "Mon, 10 Jun 2024 03:22:08 +0000", True),
            ("box@x.io", "noaddress", None, None, "bad date", None)]
    headers = spark.createDataFrame(rows, "mailbox_email string, sender_email string, sender_domain string, "
                                          "subject string, date_received string, has_unsubscribe boolean")
    out = {r.sender_email: r for r in backfill.upgrade_legacy_emails(headers, AS_OF).collect()}
    a = out["news@mail.acme.com"]
    assert a.email_id == hashlib.md5(b"box@x.io:news@mail.acme.com:Sale:Mon, 10 Jun 2024 03:22:08 +0000").hexdigest()
    # The domain brand drops a leading "mail" from the first label, which leaves nothing here.
    assert (a.sender_display_name, a.brand_name, a.processing_status) == ("news", None, "enhanced_from_existing")
    assert a.date_received == dt.datetime(2024, 6, 10, 3, 22, 8) and a.date_sent.startswith("Mon")
    assert a.text_content is None and a.marketing_score is None and a.has_unsubscribe is True
    assert a.message_id == f"<{a.email_id}@mail.acme.com>"
    b = out["noaddress"]
    assert b.date_received is None and b.has_unsubscribe is False and b.brand_name is None
    assert len(backfill.upgrade_legacy_emails(headers, AS_OF).columns) == 21


def test_attempts_round_trip_through_json_lines(spark, sf001):
    attempts = read_table(spark, sf001, "attempts")
    path = os.path.join(tempfile.mkdtemp(prefix="mailfold-backfill-"), "dump")
    files.export_table(attempts, path, "json")
    back = backfill.conform_attempts(files.read_json_records(spark, path), AS_OF)
    assert back.columns == attempts.columns

    def expected(r):
        d = r.asDict()
        for k, v in d.items():
            if isinstance(v, str) and v in ("", "None", "nan"):
                d[k] = None
        d["success"] = bool(d["success"])
        if d["signup_timestamp"] is None:
            d["signup_timestamp"] = dt.datetime(2024, 7, 1)
        return tuple(d[c] for c in attempts.columns)

    want = sorted((expected(r) for r in attempts.collect() if r.domain not in (None, "", "None", "nan")), key=repr)
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    assert got == want


def test_conform_short_form_and_junk(spark):
    records = spark.createDataFrame(
        [("a.com", "true", "m@x.io", "2024-01-01T10:00:00Z"), ("b.com", "false", "", "not a time"),
         ("nan", None, "None", None), (None, "true", "m@x.io", "2024-01-01T10:00:00Z"), ("c.com", "yes!", None, None)],
        "domain string, success string, email_used string, signup_timestamp string")
    got = sorted(tuple(r)[:4] for r in backfill.conform_attempts(records, AS_OF).collect())
    now = dt.datetime(2024, 7, 1)
    assert got == [("a.com", True, "m@x.io", dt.datetime(2024, 1, 1, 10)), ("b.com", False, None, now),
                   ("c.com", False, None, now)]


def test_flatten_saved_results(spark):
    folder = tempfile.mkdtemp(prefix="mailfold-results-")
    doc = {"emails": [
        {"email_data": {"sender_email": "news@acme.com", "subject": "S" * 120, "mailbox_name": "box",
                        "sender_domain": "acme.com", "date_received": "2024-06-01", "has_unsubscribe": True,
                        "marketing_score": 4},
         "gpt_analysis": {"brand_name": "Acme", "design_quality_score": 8, "image_vs_text_ratio": 0.7,
                          "is_mobile_optimized": True, "discount_percent": 20, "num_products_featured": "many"},
         "screenshot_path": "shots/a.png"},
        {"email_data": {"sender_email": "x@y.com", "subject": None}, "gpt_analysis": {}},
    ]}
    with open(os.path.join(folder, "results_1.json"), "w", encoding="utf-8") as fh:
        json.dump(doc, fh)
    saved = files.read_envelope_items(spark, folder, "emails")
    rows = sorted(backfill.flatten_legacy_analyses(saved, AS_OF).collect(), key=lambda r: r.sender_email)
    a, b = rows
    assert a.email_id == ("news@acme.com_" + "S" * 120)[:100]
    assert (a.brand_name, a.design_quality_score, a.image_vs_text_ratio, a.is_mobile_optimized) == ("Acme", 8, 0.7, True)
    assert (a.discount_percent, a.num_products_featured, a.industry, a.cta_count) == ("20", None, "", 0)
    assert (a.unsubscribe_visible, a.marketing_score, a.screenshot_path) == (True, 4, "shots/a.png")
    assert a.model_used == backfill.LEGACY_MODEL and json.loads(a.gpt_analysis)["brand_name"] == "Acme"
    assert b.email_id == "x@y.com_None" and b.image_vs_text_ratio == 0.0 and b.screenshot_path == ""
    assert (b.brand_name, b.social_proof_used, b.unsubscribe_visible) == ("", False, False)


def test_flatten_from_inferred_columns(spark):
    folder = tempfile.mkdtemp(prefix="mailfold-results-")
    doc = {"emails": [{"email_data": {"sender_email": "a@b.com", "subject": "Hi"},
                       "gpt_analysis": {"cta_count": 3}, "screenshot_path": "s.png"}]}
    with open(os.path.join(folder, "results_2.json"), "w", encoding="utf-8") as fh:
        json.dump(doc, fh)
    row = backfill.flatten_legacy_analyses(files.read_envelopes(spark, folder, "emails"), AS_OF).collect()[0]
    assert (row.email_id, row.cta_count, row.screenshot_path, row.brand_name) == ("a@b.com_Hi", 3, "s.png", "")
