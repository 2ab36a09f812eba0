"""Queries without reference SQL, checked against plain-Python versions over the stored tables."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from mailfold.operators import campaigns, graph
from mailfold.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_domain_groups_match_union_find(spark, data_root, folder):
    emails = Tables(spark, os.path.join(data_root, folder)).emails
    rows = emails.select("sender_domain", "reply_to").filter(F.col("sender_domain").isNotNull()).collect()
    domains = sorted({r.sender_domain for r in rows})
    parent = {d: d for d in domains}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    known = set(domains)
    for d in domains:
        labels = d.split(".")
        for i in range(1, len(labels)):
            suffix = ".".join(labels[i:])
            if suffix in known:
                union(d, suffix)
    by_reply = {}
    for r in rows:
        if r.reply_to is not None:
            by_reply.setdefault(r.reply_to.strip().lower(), set()).add(r.sender_domain)
    for group in by_reply.values():
        first = min(group)
        for d in group:
            union(first, d)
    members = {}
    for d in domains:
        members.setdefault(find(d), []).append(d)
    want = {d: (min(members[find(d)]), len(members[find(d)])) for d in domains}
    got = {r.sender_domain: (r.group_id, r.size) for r in graph.brand_domain_groups(emails).collect()}
    assert got == want


def _paths(value, prefix, out):
    if isinstance(value, dict):
        for key, child in value.items():
            path = key if not prefix else f"{prefix}.{key}"
            out.add((path, key))
            if isinstance(child, dict):
                _paths(child, path, out)
            elif isinstance(child, list) and child and isinstance(child[0], dict):
                _paths(child[0], f"{path}[0]", out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_key_profile_matches_python(spark, data_root, folder):
    analyses = Tables(spark, os.path.join(data_root, folder)).analyses
    counts = {}
    for r in analyses.select("gpt_analysis").collect():
        try:
            doc = json.loads(r.gpt_analysis, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except (TypeError, ValueError):
            continue
        found = set()
        _paths(doc, "", found)
        for path, key in found:
            if any(k in key.lower() for k in ("discount", "design", "product")):
                counts[path] = counts.get(path, 0) + 1
    got = {r.path: r.documents for r in campaigns.profile_json_keys(analyses).collect()}
    assert got == counts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_planned_activity_has_one_action_per_target(spark, data_root, folder):
    from mailfold.plans import attempts as attempt_jobs
    planned = attempt_jobs.planned_activity(spark, os.path.join(data_root, folder)).collect()
    keys = [(r.engagement_type, r.brand_domain, r.email_id) for r in planned]
    assert len(keys) == len(set(keys))
    engaged = [r.brand_domain for r in planned if r.engagement_type == "engagement"]
    assert len(engaged) == len(set(engaged))
    assert all(r.url and r.url.startswith("http") for r in planned)


def test_store_sample_is_an_exact_repeatable_subset(spark, data_root):
    from mailfold.plans import coverage
    base = os.path.join(data_root, "sf0.01")
    uncovered = {r.store_id for r in coverage.uncovered_stores(spark, base).collect()}
    for n in (1, len(uncovered), len(uncovered) + 5):
        first = [r.store_id for r in coverage.sample_uncovered_stores(spark, base, n=n, seed=11).collect()]
        again = [r.store_id for r in coverage.sample_uncovered_stores(spark, base, n=n, seed=11).collect()]
        assert len(first) == len(set(first)) == min(n, len(uncovered))
        assert set(first) <= uncovered and sorted(first) == sorted(again)


def test_daily_sender_sketches_stay_within_five_percent(spark, data_root):
    from mailfold.operators import mailbox
    emails = Tables(spark, os.path.join(data_root, "sf0.1")).emails
    exact = (emails.groupBy(F.to_date("processed_at").alias("day"), "mailbox_email")
             .agg(F.count(F.lit(1)).alias("m"), F.countDistinct(F.lower("sender_email")).alias("s"),
                  F.countDistinct("sender_domain").alias("d")))
    rows = mailbox.approx_daily_senders(emails).join(exact, ["day", "mailbox_email"]).collect()
    assert rows and all(r.messages == r.m for r in rows)
    for est, true in (("senders", "s"), ("domains", "d")):
        close = [abs(r[est] - r[true]) <= 0.05 * r[true] for r in rows]
        assert sum(close) >= 0.95 * len(rows)
        assert all(r[est] == r[true] for r in rows if r[true] <= 100)
