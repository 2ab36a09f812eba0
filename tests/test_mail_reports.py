"""Marketing profiles, campaign searches and folder placement on rows made up for these tests."""

from __future__ import annotations

import datetime as dt

from mailfold.operators import campaigns, classify, mailbox


def test_profiles_differ_in_terms_bonuses_and_phrases(spark):
    rows = [("terms", "New arrival, act now! Clearance", None, "a@b.com"), ("tags", "x", "<p>" * 25, "INFO@b.com"),
            ("more tags", None, "<p>" * 31, "a@b.com"), ("meet", "unsubscribe. quick question", "<p>", "noreply@b.com"),
            ("welcome", "Welcome to our newsletter, unsubscribe", None, "news@b.com"), ("none", None, None, None)]
    df = spark.createDataFrame(rows, "email_id string, text_content string, html_content string, sender_email string")
    found = {r.email_id: tuple(r)[1:] for r in classify.compare_marketing_profiles(df).collect()}
    # standard, relaxed, broad and loose scores, then the verdicts in that order
    assert found["terms"] == (1, 1, 3, 3, False, True, True, True)
    assert found["tags"] == (0, 3, 2, 2, False, True, True, True)
    assert found["more tags"] == (0, 1, 2, 0, False, True, True, False)
    assert found["meet"] == (9, 0, 9, 9, True, False, True, True)
    # welcome, newsletter, unsubscribe: 3 terms; the sender gives 2 more in the looser profiles
    assert found["welcome"] == (6, 12, 8, 8, False, True, True, True)
    assert found["none"] == (0, 0, 0, 0, False, False, False, False)


def test_tag_bonuses_start_above_their_counts(spark):
    counts = (20, 21, 30, 31, 50, 51, 400)
    rows = [(str(n), None, "<> a<\n" + "<\n>b>" * n + "<", None) for n in counts] + [("none", "<>" * 60 + "<" * 60, None, None)]
    df = spark.createDataFrame(rows, "email_id string, text_content string, html_content string, sender_email string")
    found = {r.email_id: tuple(r)[1:5] for r in classify.compare_marketing_profiles(df).collect()}
    assert [found[str(n)] for n in counts] == [(0, 0, 0, 0), (0, 1, 0, 0), (0, 1, 0, 0), (0, 1, 2, 0), (0, 1, 2, 0), (2, 1, 2, 0), (2, 1, 2, 0)]
    assert found["none"] == (0, 0, 0, 0)
    # more than 50 tags is all that the score asks, so no message's tags are all counted
    assert "regexp_count" not in classify.score_marketing(df)._jdf.queryExecution().analyzed().toString()


def test_warehouse_search_filters(spark):
    day = dt.datetime(2024, 6, 28)
    rows = [("1", "Shop", "x-shop.com", "a.com", "Big SALE", day, "promo", "high", "u"), ("2", None, None, None, None, None, None, None, "u"),
            ("3", "B", "salem.com", "b.com", "hi", day - dt.timedelta(days=20), "Promo", "low", "u"),
            ("4", "C", "c.com", "c.com", "s.le", dt.datetime(2023, 12, 31), "x", "low", "u")]
    mart = spark.createDataFrame(rows, "email_id string, brand string, store_id string, sender_domain string, subject string, "
                                       "date_received timestamp, campaign_theme string, design_level string, screenshot_url string")
    ids = lambda **filters: sorted(r.email_id for r in campaigns.warehouse_search(mart, "2024-07-01 00:00:00", **filters).collect())
    assert ids() == ["1", "2", "3", "4"] and ids(search="sale") == ["1", "3"] and ids(search="s_le") == ["1", "3", "4"]
    assert ids(brand="SALEM.com") == ["3"] and ids(theme="PROMO") == ["1", "3"] and ids(level="All Levels", brand="shop") == ["1"]
    assert ids(date_range="Last 7 days") == ["1"] and ids(date_range="Last 30 days") == ["1", "3"] == ids(date_range="This Year")
    assert ids(date_range="all") == ["1", "2", "3", "4"]


def test_placement_by_folder(spark):
    rows = [("m", "INBOX", 1, "a.com"), ("m", "INBOX", 1, "a.com"), ("n", "[Gmail]/Spam", 1, "a.com"), ("n", "Sent", 2, "a.com"),
            ("n", "Junk E-mail", 2, "a.com"), ("n", "News", 3, "a.com"), ("n", "INBOX", 3, None), ("m", "Archive", 9, "b.com"),
            ("m", "x/Promotions", 2, "c.com")]
    df = spark.createDataFrame(rows, "mailbox_email string, folder string, seq long, sender_domain string")
    assert sorted(map(tuple, mailbox.inbox_placement(df).collect())) == [("a.com", 4, 2, 1, 0, 2, 1, 0.5), ("c.com", 1, 1, 0, 1, 0, 0, 0.0)]
