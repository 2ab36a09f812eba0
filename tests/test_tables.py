"""Stored tables under repeated loads, and reports over stores and signups on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from mailfold.operators import brands, signups, stores
from mailfold.plans import attempts as attempt_jobs
from mailfold.plans import coverage
from mailfold.plans import signups as signup_jobs
from mailfold.sources import sinks
from mailfold.sources.tables import Tables

DAY = dt.datetime(2024, 3, 1)


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names
            if f.endswith(".parquet")}


def test_store_batches_rewrite_only_the_parts_they_touch(spark, sf001, tmp_path):
    docs, target = Tables(spark, sf001).store_docs, str(tmp_path / "stores")
    coverage.merge_stores(docs, target, "2024-04-01 00:00:00", parts=8)
    before, old = files(target), {r.store_id: r for r in coverage.stored_stores(spark, target).collect()}
    name = min(old)
    batch = (docs.filter(F.col("name") == name).limit(1).withColumns(
        {"last_updated_at": F.lit("2025-01-01T00:00:00Z"), "title": F.lit(None).cast("string"), "merchant_name": F.lit("New")}))
    batch = batch.unionByName(batch.withColumn("name", F.lit("added.example")))
    seen = []
    for _ in range(2):
        coverage.merge_stores(batch, target, "2024-07-01 00:00:00", parts=8)
        now = {r.store_id: r for r in coverage.stored_stores(spark, target).collect()}
        assert set(now) == {*old, "added.example"}
        assert (now[name].merchant_name, now[name].title) == ("New", None)
        assert (now[name].row_created_at, now[name].row_updated_at) == (dt.datetime(2024, 4, 1), dt.datetime(2024, 7, 1))
        assert now["added.example"].row_created_at == dt.datetime(2024, 7, 1)
        assert all(now[k] == old[k] for k in old if k != name)
        seen.append(now)
    assert seen[0] == seen[1]
    changed = {os.path.dirname(path) for path, time in before.items() if files(target).get(path) != time}
    assert len({os.path.dirname(path) for path in before}) == 8 and 1 <= len(changed) <= 2


def test_attempt_loads_account_for_every_line_and_repeat_without_effect(spark, odd, tmp_path):
    t, target = Tables(spark, odd), str(tmp_path / "attempts")
    attempt_jobs.write_attempts(spark, t.attempt_logs, t.attempts, target)
    merged = sinks.read_current(spark, f"{target}/attempts")
    ledger = sinks.read_current(spark, f"{target}/ledger").collect()
    lines = {r.source_file: r["count"] for r in t.attempt_logs.groupBy("source_file").count().collect()}
    assert {r.source_file: r.quarantined + r.repeated + r.known + r.inserted for r in ledger} == lines
    assert merged.count() == t.attempts.count() + sum(r.inserted for r in ledger)
    assert sinks.read_current(spark, f"{target}/quarantine").count() == sum(r.quarantined for r in ledger) > 0
    attempt_jobs.write_attempts(spark, t.attempt_logs, merged.drop("signup_day"), target)
    assert sinks.read_current(spark, f"{target}/attempts").count() == merged.count()
    assert {r.inserted for r in sinks.read_current(spark, f"{target}/ledger").collect()} == {0}


def test_adding_a_signup_list_twice_adds_nothing(spark, sf001, tmp_path):
    t, target = Tables(spark, sf001), str(tmp_path / "tracked")
    sinks.write_snapshot(t.signups, f"{target}/signups")
    counts = []
    for _ in range(2):
        signup_jobs.write_signups(t.signup_list, target)
        counts.append(sinks.read_current(spark, f"{target}/signups").count())
    assert counts[0] == counts[1] > t.signups.count()
    assert sinks.read_current(spark, f"{target}/rejected").count() == signup_jobs.rejected_signups(spark, sf001).count()


def test_store_funnel_stages(spark):
    shops = spark.createDataFrame([("a.com", 5_000_000), ("WWW.b.com", None), ("c.com", 0), ("d.com", 9), ("e.com", 9)],
                                  "store_id string, estimated_sales_yearly long")
    tried = spark.createDataFrame([("https://c.com/", False), ("c.com", False), ("b.com", True), ("", True), (None, True)],
                                  "domain string, success boolean")
    signed = spark.createDataFrame([("www.D.com",), ("d.com",), (None,)], "brand_domain string")
    mail = spark.createDataFrame([("1", "a.com"), ("1", "a.com"), ("2", "A.com"), ("3", "mail.a.com"), ("4", "b.com")],
                                 "email_id string, sender_domain string")
    notes = spark.createDataFrame([("1", "completed"), ("1", "completed"), ("2", "failed")], "email_id string, processing_status string")
    found = {r.store_id: tuple(r)[1:] for r in stores.store_funnel(shops, tried, signed, mail, notes).collect()}
    assert found == {"a.com": ("< $100K", 0, False, 2, 1, "annotated"), "WWW.b.com": (None, 1, True, 1, 0, "receiving"),
                     "c.com": (None, 2, False, 0, 0, "attempted"), "d.com": ("< $100K", 0, True, 0, 0, "signed_up"),
                     "e.com": ("< $100K", 0, False, 0, 0, "catalogue")}


def test_brand_benchmark_ranks_ties_inside_a_band(spark):
    sizes = {"a": 9, "b": 5, "c": 5, "d": 4, "e": 1, "f": 8}
    rows = [(s, 100, 10 if s == "a" else None, s == "b") for s, n in sizes.items() for _ in range(n)]
    rows += [("rich", 10**12, 5, None), (None, 100, 1, True), ("poor", 0, 1, True)]
    mart = spark.createDataFrame(rows, "store_id string, estimated_revenue long, discount long, personalization_used boolean")
    found = {r.store_id: r for r in brands.brand_benchmark(mart).collect()}
    assert {s: r.volume_rank for s, r in found.items()} == {"a": 1, "f": 2, "b": 3, "c": 3, "d": 5, "e": 6, "rich": 1}
    assert (found["b"].peers, found["b"].peer_discount, found["b"].personalized_share) == (6, 10.0, 1.0)
    assert found["b"].peer_campaigns == 32 / 6 and found["rich"].revenue_band == "$50M+"


def test_signup_series_counts_a_message_once(spark):
    tracked = spark.createDataFrame(
        [("s", "Shop.com", " Me@x.io ", DAY, ["www.shop.com", "mail.shop.com"]), ("s", "shop.com", "me@x.io", DAY + dt.timedelta(days=1), None),
         ("never", "shop.com", "me@x.io", None, None)],
        "signup_id string, brand_domain string, signup_email string, signup_date timestamp, expected_sender_domains array<string>")
    hour = dt.timedelta(hours=1)
    mail = [("b", DAY, "me@x.io", "shop.com", "old", DAY + 30 * hour), ("b", DAY + hour, "me@x.io", "shop.com", "new", DAY + 30 * hour),
            ("a", DAY, "ME@x.io", "www.Shop.com", "first", DAY), ("c", DAY, "me@x.io", "mail.shop.com", None, DAY + 30 * hour),
            ("early", DAY, "me@x.io", "shop.com", "x", DAY - hour), ("other", DAY, "you@x.io", "shop.com", "x", DAY + hour)]
    mail = spark.createDataFrame(mail, "email_id string, processed_at timestamp, mailbox_email string, sender_domain string, "
                                       "subject string, date_received timestamp")
    notes = spark.createDataFrame([("a", "flow")], "email_id string, flow_vs_campaign string")
    found = signups.signup_mail_series(tracked, mail, notes).orderBy("step").collect()
    assert [(r.signup_id, r.step, r.email_id, r.subject, r.days, r.flow_vs_campaign) for r in found] == [
        ("s", 1, "a", "first", 0, "flow"), ("s", 2, "b", "new", 1, None), ("s", 3, "c", None, 1, None)]
