"""File sources and exports: round trips through real files and hand-built odd files.

Addresses, domains and file contents written here by hand are made up for the tests.
"""

from __future__ import annotations

import csv
import json
import os
import tempfile

from pyspark.sql import functions as F

from mailfold.sources import files, sinks
from mailfold.sources.tables import read_table


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="mailfold-files-")


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def _write_csv(path: str, df) -> str:
    """The rows as a spreadsheet program exports them (NULL as an empty cell)."""
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(df.columns)
        w.writerows([["" if v is None else v for v in r] for r in df.collect()])
    return path


def test_signup_list_csv_round_trip(spark, sf001):
    sheet = read_table(spark, sf001, "signup_list")
    path = _write_csv(os.path.join(_scratch(), "sheet.csv"), sheet)
    got = sorted(tuple(r) for r in files.read_signup_list(spark, path).collect())
    want = []
    for r in sheet.collect():
        brand, domain = (r.brand_name or "").strip(), (r.domain or "").strip()
        if brand and domain:
            want.append((brand, domain, (r.signup_email or "").strip(), r.signup_date or "", r.category or "",
                         r.notes or ""))
    assert got == sorted(want)


def test_signup_list_missing_columns_and_padding(spark):
    path = _write(os.path.join(_scratch(), "s.csv"),
                  "brand_name,domain\n  Acme  , acme.com \n,b.com\nC,\n")
    assert [tuple(r) for r in files.read_signup_list(spark, path).collect()] == [
        ("Acme", "acme.com", "", "", "", "")]


def test_domain_list_from_csv_and_text(spark):
    folder = _scratch()
    path = os.path.join(folder, "domains.csv")
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(["Domain", "url", "notes"])
        w.writerows([["HTTPS://www.Acme.com/shop", "", "x"], ["", "bolt.io/", ""], ["localhost", "", ""],
                     ["", "", "empty"], ["acme.com", "ignored.com", ""]])
    got = [r.site for r in files.read_domain_list(spark, path).collect()]
    assert got == ["https://acme.com", "https://bolt.io", "https://acme.com"]
    text = _write(os.path.join(folder, "list.txt"), "www.c.com\n\nnodot\nhttp://d.org/x\n")
    assert [r.site for r in files.read_domain_list(spark, text, text_list=True).collect()] == [
        "https://c.com", "https://d.org"]


def test_domain_list_matches_python_over_store_docs(spark, sf001):
    names = read_table(spark, sf001, "store_docs").select(F.col("platform_domain").alias("domain"))
    path = _write_csv(os.path.join(_scratch(), "stores.csv"), names)
    got = sorted(r.site for r in files.read_domain_list(spark, path).collect())
    want = []
    for r in names.collect():
        value = (r.domain or "").strip()
        if not value:
            continue
        clean = value.lower()
        for prefix in ("https://", "http://"):
            if clean.startswith(prefix):
                clean = clean[len(prefix):]
                break
        if clean.startswith("www."):
            clean = clean[4:]
        site = "https://" + clean.rstrip("/").split("/")[0]
        if "." in site:
            want.append(site)
    assert got == sorted(want)


def test_mailbox_roster_reads_address_only(spark):
    # A byte-order mark before the header, as spreadsheet exports write it; passwords are made up.
    path = _write(os.path.join(_scratch(), "roster.csv"),
                  "﻿Email,Password\na@x.io,secret1\nnot-an-address,secret2\nb@y.com,secret3\n")
    roster = files.read_mailbox_roster(spark, path)
    assert roster.columns == ["mailbox_email"]
    assert [r.mailbox_email for r in roster.collect()] == ["a@x.io", "b@y.com"]


def test_json_records_array_and_lines(spark):
    folder = _scratch()
    array = _write(os.path.join(folder, "stores.json"),
                   json.dumps([{"name": "a.com", "merchant_name": "A"}, {"name": "b.com", "merchant_name": None}]))
    records = files.read_json_records(spark, array)
    assert sorted(r.name for r in records.collect()) == ["a.com", "b.com"]
    assert files.record_kind(records) == "stores"
    lines = _write(os.path.join(folder, "attempts.jsonl"),
                   '{"domain": "a.com", "email_used": "m@x.io", "signup_timestamp": "2024-01-01T00:00:00"}\n'
                   '{"domain": "b.com", "email_used": "m@x.io", "sig\n'
                   '{"domain": "c.com", "email_used": "m@x.io", "signup_timestamp": "2024-01-02T00:00:00"}\n')
    records = files.read_json_records(spark, lines)
    assert sorted(r.domain for r in records.collect()) == ["a.com", "c.com"]
    assert files.record_kind(records) == "attempts"
    other = _write(os.path.join(folder, "other.jsonl"), '{"x": 1}\n')
    assert files.record_kind(files.read_json_records(spark, other)) == "unknown"


def test_envelopes_unnest_in_order(spark):
    folder = _scratch()
    _write(os.path.join(folder, "run1.json"),
           json.dumps({"emails": [{"subject": "s1", "n": 1}, {"subject": "s2", "n": 2}], "total": 2}))
    _write(os.path.join(folder, "run2.json"), json.dumps({"emails": [], "total": 0}))
    got = sorted((os.path.basename(r.source_file), r.position, r.subject)
                 for r in files.read_envelopes(spark, folder, "emails").collect())
    assert got == [("run1.json", 0, "s1"), ("run1.json", 1, "s2")]
    bare = os.path.join(_scratch(), "signups.json")
    _write(bare, json.dumps([{"brand_name": "A"}, {"brand_name": "B"}, {"brand_name": "C"}]))
    got = [(r.position, r.brand_name) for r in files.read_envelopes(spark, bare, "signups").orderBy("position").collect()]
    assert got == [(0, "A"), (1, "B"), (2, "C")]


def test_export_json_round_trip_with_schema(spark, sf001):
    signups = read_table(spark, sf001, "signups")
    path = os.path.join(_scratch(), "export")
    files.export_table(signups, path, "json")
    back = spark.read.schema(signups.schema).json(path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, signups.collect()), key=repr)
    schema = {f["name"]: (f["type"], f["mode"]) for f in files.read_schema_file(spark, path)}
    assert schema["expected_sender_domains"] == ("STRING", "REPEATED")
    assert schema["total_emails_received"][0] == "INTEGER"
    assert schema["signup_date"][0] == "TIMESTAMP"


def test_export_csv_joins_arrays(spark, sf001):
    signups = read_table(spark, sf001, "signups").select("signup_id", "expected_sender_domains")
    path = os.path.join(_scratch(), "export")
    files.export_table(signups, path, "csv")
    back = {r.signup_id: r.expected_sender_domains
            for r in spark.read.option("header", True).csv(path).collect()}
    for r in signups.collect():
        if r.expected_sender_domains is None:
            assert back[r.signup_id] is None
        elif r.expected_sender_domains:
            assert back[r.signup_id] == "; ".join(r.expected_sender_domains)


def test_write_table_append_and_replace(spark, sf001):
    attempts = read_table(spark, sf001, "attempts")
    target = os.path.join(_scratch(), "attempts")
    sinks.write_table(attempts, target, "append", day_column="signup_timestamp")
    sinks.write_table(attempts, target, "append", day_column="signup_timestamp")
    assert spark.read.parquet(target).count() == 2 * attempts.count()
    days = {r.day for r in spark.read.parquet(target).select("day").distinct().collect()}
    assert days == {r.d for r in attempts.select(F.to_date("signup_timestamp").alias("d")).distinct().collect()}
    replaced = os.path.join(_scratch(), "attempts_current")
    sinks.write_table(attempts, replaced, "replace")
    sinks.write_table(attempts.limit(5), replaced, "replace")
    assert sinks.read_current(spark, replaced).count() == 5
