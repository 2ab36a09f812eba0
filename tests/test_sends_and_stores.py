"""Sends, the campaign calendar, store periods, link attribution and signup checks on rows made up for these tests."""

from __future__ import annotations

import datetime as dt

from mailfold.operators import brands, campaigns, mailbox, signups, stores

DAY = dt.datetime(2024, 3, 4)  # a Monday
HOUR = dt.timedelta(hours=1)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_sends_end_after_a_gap_of_more_than_a_day(spark):
    at = lambda hours: DAY + hours * HOUR
    rows = [("a.com", " Big Sale\n", at(0), "1", "m"), ("a.com", "big sale", at(24), "2", "n"), ("a.com", "BIG SALE", at(24), "2", "n"),
            ("a.com", "Big sale", at(47), "3", "m"),
            ("a.com", "Big sale", at(71) + dt.timedelta(microseconds=1), "4", "m"),
            ("mail.a.com", "Big sale", at(1), "5", "m"), ("a.com", None, at(5), "6", "m"), ("a.com", "  ", at(6), "7", "m"),
            (None, "x", at(0), "8", "m"), ("a.com", "x", None, "9", "m")]
    df = spark.createDataFrame(rows, "sender_domain string, subject string, date_received timestamp, email_id string, mailbox_email string")
    last = at(71) + dt.timedelta(microseconds=1)
    assert rows_of(mailbox.campaign_sends(df)) == sorted([
        ("a.com", "big sale", at(0), at(47), 3, 2), ("a.com", "big sale", last, last, 1, 1), ("a.com", "", at(5), at(6), 2, 1),
        ("mail.a.com", "big sale", at(1), at(1), 1, 1)], key=str)
    assert mailbox.campaign_sends(df.limit(0)).collect() == []


def test_sends_equal_a_plain_scan_in_order(spark):
    times = [(i * i * 7919) % (40 * 24) for i in range(300)]  # hours over 40 days, with gaps and repeats
    df = spark.createDataFrame([("a.com", "t", DAY + h * HOUR, str(i), str(i % 7)) for i, h in enumerate(times)],
                               "sender_domain string, subject string, date_received timestamp, email_id string, mailbox_email string")
    for gap in (1, 3, 24):
        expected = []
        for h in sorted(times):
            if expected and h - expected[-1][1] <= gap:
                expected[-1][1:] = [h, expected[-1][2] + 1]
            else:
                expected.append([h, h, 1])
        got = mailbox.campaign_sends(df, gap).select("started", "ended", "messages")
        assert rows_of(got) == sorted([(DAY + a * HOUR, DAY + b * HOUR, n) for a, b, n in expected], key=str)


def test_calendar_totals_count_a_campaign_once(spark):
    mart = spark.createDataFrame(
        [(DAY, "s", "sale", "10% off", "a.com"), (DAY + 150 * HOUR, "s", "", None, "a.com"), (DAY, None, "sale", "30%", "b.com"),
         (DAY - HOUR, "bare", "sale", "up to 5%", None), (None, "s", "sale", "1%", "a.com")],
        "date_received timestamp, store_id string, campaign_theme string, discount_percent string, sender_domain string")
    shops = spark.createDataFrame([("s", ["Shoes", "Hats", "Shoes", "", None]), ("bare", None)], "store_id string, categories array<string>")
    week, before = DAY.date(), DAY.date() - dt.timedelta(days=7)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in campaigns.campaign_calendar(mart, shops).collect()}
    assert found[week, None, None] == (3, 2, 20.0, 1.0)
    assert found[week, None, "sale"] == (2, 2, 20.0, 2 / 3) and found[week, None, "general"] == (1, 1, None, 1 / 3)
    assert found[week, "Hats", None] == found[week, "Shoes", None] == (2, 1, 10.0, 1.0)
    assert found[week, "Shoes", "sale"] == (1, 1, 10.0, 0.5) and found[week, "Uncategorised", "sale"] == (1, 1, 30.0, 1.0)
    assert found[before, "Uncategorised", None] == (1, 0, None, 1.0)
    assert len(found) == 3 + 3 + 3 + 2 + 4


STORE_DOC = ("name string, last_updated_at string, platform string, country_code string, estimated_sales_yearly long, "
             "apps array<struct<name string, token string, installed_at string, state string>>, "
             "technologies array<struct<name string, installed_at string>>")


def test_store_periods(spark):
    app = [("Klaviyo", None, None, "active")]
    docs = [("s", "2024-01-01T00:00:00", "x", "US", 100, None, None), ("s", "2024-01-02T00:00:00.500Z", "x", "US", 900, None, None),
            ("s", "2024-01-03T00:00:00", "x", None, 900, None, None), ("s", "2024-01-03T00:00:00", "x", None, 900, None, None),
            ("s", "2024-01-04T00:00:00", "x", None, 900, app, None), ("s", "2024-01-05T00:00:00", "x", "US", 0, None, None),
            ("s", "soon", "y", "US", 0, None, None), ("s", None, "y", "US", 0, None, None),
            ("S", "2024-01-09T00:00:00", None, None, None, None, None)]
    day = lambda d: dt.datetime(2024, 1, d)
    assert rows_of(stores.store_history(spark.createDataFrame(docs, STORE_DOC))) == [
        ("S", day(9), None, None, None, None, None), ("s", day(1), day(3), "x", "US", "< $100K", None),
        ("s", day(3), day(4), "x", None, "< $100K", None), ("s", day(4), day(5), "x", None, "< $100K", True),
        ("s", day(5), None, "x", "US", None, None)]


def test_unknown_senders_belong_to_the_store_most_messages_link_to(spark):
    shops = spark.createDataFrame([("b-shop", "www.Shop.com"), ("a-shop", "shop.com/"), ("eu", "eu.shop.com"), ("none", ""), ("null", None)],
                                  "store_id string, platform_domain string")
    link = lambda *urls: "".join(f'<a href="{u}">x</a>' for u in urls)
    rows = [("1", " News.net", link("https://eu.shop.com/a", "https://x.eu.shop.com", "https://shop.com")), ("1", "news.net", None),
            ("2", "news.net", link("HTTPS://WWW.SHOP.COM/?q", "mailto:a@eu.shop.com")), ("3", "news.net", link("https://notshop.com", "/eu.shop.com")),
            ("4", "tie.net", link("https://shop.com", "https://eu.shop.com")), ("5", "shop.com", link("https://eu.shop.com")),
            ("6", "quiet.net", None), ("7", None, link("https://shop.com"))]
    df = spark.createDataFrame(rows, "email_id string, sender_domain string, html_content string")
    assert rows_of(stores.attribute_unknown_senders(df, shops)) == [("news.net", "a-shop", 2, 3, 2 / 3), ("tie.net", "a-shop", 1, 1, 1.0)]


def test_claimed_signups_against_mail(spark):
    claims = [("https://www.A.com/", True, " Me@x.com", DAY), ("a.com", True, "me@x.com", DAY + HOUR), ("b.com", True, "me@x.com", DAY),
              ("c.com", True, "me@x.com", DAY + 24 * 20 * HOUR), ("d.com", False, "me@x.com", DAY), ("e.com", True, " ", DAY), ("f.com", True, None, DAY)]
    attempts = spark.createDataFrame(claims, "domain string, success boolean, email_used string, signup_timestamp timestamp")
    mail = [("1", "me@X.com", "news.a.com", DAY), ("1", "me@x.com", "news.a.com", DAY), ("2", "me@x.com", " A.com", DAY + 24 * 30 * HOUR - HOUR),
            ("3", "me@x.com", "a.com", DAY + 24 * 30 * HOUR), ("4", "me@x.com", "a.com", DAY - HOUR), ("5", "me@x.com", "notb.com", DAY),
            ("6", "you@x.com", "b.com", DAY), ("7", "me@x.com", "b.com", None), ("8", "me@x.com", None, DAY)]
    emails = spark.createDataFrame(mail, "email_id string, mailbox_email string, sender_domain string, date_received timestamp")
    assert rows_of(signups.verify_signup_mail(attempts, emails, "2024-04-10 00:00:00")) == [
        ("a.com", "me@x.com", DAY, 2, DAY, "confirmed"), ("b.com", "me@x.com", DAY, 0, None, "silent"),
        ("c.com", "me@x.com", DAY + 24 * 20 * HOUR, 0, None, "waiting")]


def test_retail_census_reads_subject_sender_and_body(spark):
    day = dt.datetime(2024, 6, 1)
    rows = [("m", "INBOX", 1, "Shop <info@a-b.com>", "a-b.com", "Hi", "save now, best proposal", "", day),   # outreach wording in the body only
            ("m", "INBOX", 1, "Shop <info@a-b.com>", "a-b.com", "Hi", "save now, best proposal", "", day),
            ("n", "inbox", 1, "Shop <MARKETING@a-b.com>", "a-b.com", "Hi", "", "<b>COUPON</b>", day),
            ("n", "inbox", 2, "info@c.com", "c.com", "Hi", "text", "coupon", day),                            # HTML counts only without text
            ("n", "inbox", 3, "bob@d.com", "d.com", "Sale", "", "", day), ("n", "inbox", 4, "info@icloud.com", "icloud.com", "Sale", "", "", day),
            ("n", "inbox", 5, "info@e.com", "e.com", "Sale", None, None, day - HOUR), ("n", "inbox", 6, "info@f.com", "f.com", "Sale", None, None, None),
            ("n", "inbox", 7, "info@", None, "Sale", None, None, day), ("n", "inbox", 8, "info@own.com", "own.com", "Sale", None, None, day)]
    decoded = spark.createDataFrame(rows, "mailbox_email string, folder string, seq long, from_header string, sender_domain string, "
                                          "subject string, text_content string, html_content string, date_received timestamp")
    census = brands.retail_brand_census(decoded, "2024-07-01 13:00:00", own_terms=["OWN.com"])
    assert rows_of(census) == [("a-b.com", "A-B", 2, 2)]
