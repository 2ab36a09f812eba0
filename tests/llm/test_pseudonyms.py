"""Pseudonyms keep formats, links and everything else in the text."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from mailfold.llm import pseudonyms

from .corpora import empty_documents, odd_documents


def luhn(digits):
    d = [int(c) for c in digits][::-1]
    return (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0


# Invented personal data, made up for this test.
CARD, PHONE, MAIL, PLACE, BORN = "4539578763621486", "+1 (017) 555-7713", "Ann.Lee+7@mail2.example.com", "97.51.17.173", "1984-02-29"


def texts(spark, rows, key="k"):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    return [r.text for r in pseudonyms.pseudonymise(docs, key).orderBy("doc_id").collect()]


def test_values_keep_their_format_and_stay_linked(spark):
    line = f"pay {CARD}, call {PHONE}! mail <{MAIL}>; from {PLACE}. born {BORN}"
    spaced = " ".join(CARD[i:i + 4] for i in range(0, 16, 4))
    one, two, cards = texts(spark, [line, f"again {PLACE} and {MAIL} {CARD}###", spaced])
    found = re.fullmatch(r"pay (\d{16}), call (\+1 \(\d{3}\) \d{3}-\d{4})! mail <([A-Z][a-z]{2}\.[A-Z][a-z]{2}\+\d@mail2\.example\.com)>;"
                         r" from (\d+\.\d+\.\d+\.\d+)\. born (\d{4}-\d\d-\d\d)", one)
    card, phone, mail, place, born = found.groups()
    assert luhn(card) and all(int(p) < 256 for p in place.split(".")) and dt.date.fromisoformat(born)
    assert not {card, phone, mail, place, born} & {CARD, PHONE, MAIL, PLACE, BORN}
    assert two == f"again {place} and {mail} {card}###"
    assert cards.replace(" ", "") == card and re.fullmatch(r"(\d{4} ){3}\d{4}", cards)
    assert texts(spark, [line], key="other") != [one]


def iban_ok(value):
    plain = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_values_beside_other_numbers_are_found(spark):
    one, two, three = texts(spark, [f"{CARD} 12", f"{BORN} 1990-01-01", f"{BORN} 12345"])
    assert luhn(one[:16]) and one[:16] != CARD and one[16:] == " 12"
    assert all(map(dt.date.fromisoformat, two.split())) and BORN not in two and "1990-01-01" not in two
    assert BORN not in three and three.endswith(" 12345")


def test_more_formats(spark):
    # Invented values: two account numbers with valid check digits, security and phone numbers, dates.
    values = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "123-45-6789", "(555) 123-4567", "555-123-4567",
              "12/03/1985", "25/03/1985", "25.03.1985"]
    new = texts(spark, [f"<{v}>" for v in values])
    assert all(n[1:-1] != v for v, n in zip(values, new))
    shape = lambda text: re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text))
    assert [shape(n) for n in new] == [shape(f"<{v}>") for v in values]
    assert iban_ok(new[0][1:-1]) and iban_ok(new[1][1:-1]) and new[0].startswith("<GB") and new[1].startswith("<DE")
    dt.datetime.strptime(new[5], "<%m/%d/%Y>"), dt.datetime.strptime(new[6], "<%d/%m/%Y>"), dt.datetime.strptime(new[7], "<%d.%m.%Y>")
    assert texts(spark, ["666-12-1234 000-11-1111", "GB83 WEST 1234 5698 7654 32", "31.02.2020"]) == [
        "666-12-1234 000-11-1111", "GB83 WEST 1234 5698 7654 32", "31.02.2020"]


def test_security_numbers_are_permuted(spark):
    number = F.concat_ws("-", F.lpad((F.col("id") % 4 + 664).cast("string"), 3, "0"), F.lit("01"), F.lpad((F.col("id") + 1).cast("string"), 4, "0"))
    rows = spark.range(2000).filter("id % 4 != 2").select(number.alias("a"), pseudonyms.social_pseudonym(number, "k").alias("b")).collect()
    assert len({r.b for r in rows}) == len(rows) and all(re.fullmatch(r"(?!666|000|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", r.b) for r in rows)


def test_invalid_values_and_other_text_stay(spark):
    same = ["no 4539578763621487 here", "at 300.1.2.3 or 1.2.3.4.5", "on 2023-02-30", "version 1.2.3", "", None,
            "x" * 50000, "1" * 40, "a@b", "é ñ | € 😀\n\ttab"]
    assert texts(spark, same) == same


def test_permutations_map_every_value_to_another_place(spark):
    numbers = spark.range(12 * 35).select(pseudonyms.permute_number(F.col("id"), (12, 35), "k", "n").alias("n"))
    assert sorted(r.n for r in numbers.collect()) == list(range(12 * 35))
    strings = spark.range(1000).select(pseudonyms.permute_text(F.lpad(F.col("id").cast("string"), 3, "0"), "k", "t").alias("t"))
    assert sorted(r.t for r in strings.collect()) == [f"{i:03d}" for i in range(1000)]


def test_odd_rows_and_plan(spark):
    docs = odd_documents(spark)
    out = pseudonyms.pseudonymise(docs, "k")
    assert out.schema.simpleString() == docs.schema.simpleString()
    assert sorted(map(str, out.collect())) == sorted(map(str, docs.collect()))
    assert pseudonyms.pseudonym_report(docs, "k").count() == docs.count()
    assert pseudonyms.pseudonymise(empty_documents(spark), "k").count() == 0
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
