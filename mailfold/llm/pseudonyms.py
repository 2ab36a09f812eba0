"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Payment card and bank account numbers, social security numbers, phone numbers,
network addresses, dates and mail addresses are found by pattern, validated
(check digits, ranges, calendar), and replaced through a keyed Feistel
permutation of all values of their format.  A value therefore always has the same
pseudonym under one key, equal values stay linked across documents, different
values stay different, and a replaced card number still has a valid check digit, a
date is still a date.  The one exception are dates such as 25/03/1990: they are
read day first only where no month comes first, so that two of them may meet.
All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# What is looked for.  Every pattern is bounded and starts at an edge, so that
# the search stays linear in the text.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]{1,64}@(?:[A-Za-z0-9\-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "phone": r"(?<![0-9+])\+[0-9]{1,3}[ .\-]?\(?[0-9]{2,4}\)?(?:[ .\-]?[0-9]{2,4}){2,4}(?![0-9])",
    "date": r"(?<![0-9\-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9\-])",
    "numeric date": r"(?<![0-9/.])[0-9]{2}(?:/[0-9]{2}/|\.[0-9]{2}\.)[0-9]{4}(?![0-9]|[/.][0-9])",
    "social security": r"(?<![0-9\-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9\-])",
    "national phone": r"(?<![0-9\-])(?:\([0-9]{3}\) ?|[0-9]{3}[\-.])[0-9]{3}[\-.][0-9]{4}(?![0-9\-])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    # Groups of four and a rest, of 4-6-5 and 4-6-4, or no groups.
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ \-][0-9]{4}){3}(?:[ \-][0-9]{1,3})?|[0-9]{4}[ \-][0-9]{6}[ \-][0-9]{4,5})(?![0-9])",
    "address": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
}
ANY = "|".join(PATTERNS.values())

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
FIRST_DAY, DAYS = "1801-01-01", (189, 773)  # 189 * 773 days: the 400 years up to 2200-12-31


def _digest(key: str, kind: str, step: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), value.cast("string")), 256)


def permute_number(value: Column, halves: tuple[int, int], key: str, kind: str) -> Column:
    """Feistel permutation of the numbers below ``halves[0] * halves[1]``."""
    a, b = halves

    def turn(state, step):
        def moved(half, other, size):
            shift = F.conv(F.substring(_digest(key, kind, step, other), 1, 12), 16, 10).cast("long")
            return F.pmod(half + shift, F.lit(size).cast("long"))
        return F.when(step % 2 == 0, F.struct(moved(state["l"], state["r"], a).alias("l"), state["r"].alias("r"))) \
            .otherwise(F.struct(state["l"].alias("l"), moved(state["r"], state["l"], b).alias("r")))

    start = F.struct(F.floor(value / b).cast("long").alias("l"), F.pmod(value, F.lit(b)).cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["l"] * b + s["r"])


def permute_text(value: Column, key: str, kind: str) -> Column:
    """Feistel permutation of strings that keeps length, digits, letters, their case and all other characters."""
    def shifted(half, other, step):
        stream = _digest(key, kind, step, other)

        def moved(char, i):
            by = F.conv(F.substr(stream, F.pmod(i * 5, F.lit(60)) + 1, F.lit(5)), 16, 10).cast("int") + i
            out = char
            for alphabet in (LOWER, UPPER, DIGITS):
                at = F.instr(F.lit(alphabet), char)
                out = F.when(at > 0, F.substr(F.lit(alphabet), F.pmod(at - 1 + by, F.lit(len(alphabet))) + 1, F.lit(1))) \
                    .otherwise(out)
            return out
        return F.array_join(F.transform(F.split(half, ""), moved), "")

    def turn(state, step):
        return F.when(step % 2 == 0, F.struct(shifted(state["l"], state["r"], step).alias("l"), state["r"].alias("r"))) \
            .otherwise(F.struct(state["l"].alias("l"), shifted(state["r"], state["l"], step).alias("r")))

    half = F.ceil(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), half).alias("l"), F.substr(value, half + 1).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: F.concat(s["l"], s["r"]))


def _luhn_sum(digits: Column, doubled_last: bool) -> Column:
    """Check-digit sum; ``doubled_last`` tells whether the last digit given is one of those doubled."""
    backwards = F.split(F.reverse(digits), "")
    each = F.transform(backwards, lambda c, i: F.when(
        (i % 2 == 0) == F.lit(doubled_last),
        c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, x: a + x)


def _spread(digits: Column, shape: Column, kind: str = "[0-9]") -> Column:
    """The digits in the places of the digits (or characters of another kind) of ``shape``."""
    def place(state, char):
        is_digit = char.rlike(kind)
        return F.struct(F.concat(state["out"], F.when(is_digit, F.substr(digits, state["n"], F.lit(1))).otherwise(char)).alias("out"),
                        (state["n"] + F.when(is_digit, 1).otherwise(0)).alias("n"))
    return F.aggregate(F.split(shape, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("n")), place, lambda s: s["out"])


def card_pseudonym(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = permute_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = F.pmod(10 - _luhn_sum(body, True) % 10, F.lit(10)).cast("string")
    return F.when(_luhn_sum(digits, False) % 10 == 0, _spread(F.concat(body, check), value)).otherwise(value)


def address_pseudonym(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, p: a * 256 + p)
    new = permute_number(number, (65536, 65536), key, "address")
    octets = [F.pmod(F.shiftright(new, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)]
    return F.when(F.forall(parts, lambda p: p < 256), F.concat_ws(".", *octets)).otherwise(value)


def date_pseudonym(value: Column, key: str, *formats: str) -> Column:
    """Another date in the first of the formats that reads the value."""
    out = value
    for form in reversed(formats):
        day = F.datediff(F.try_to_date(value, form), F.lit(FIRST_DAY).cast("date")).cast("long")
        new = F.date_add(F.lit(FIRST_DAY).cast("date"), permute_number(day, DAYS, key, "date").cast("int"))
        out = F.when(day.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(new, form)).otherwise(out)
    return out


def social_pseudonym(value: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups from 01 and serial numbers from 0001 are in use."""
    area, group, serial = (F.substr(value, F.lit(at), F.lit(n)).cast("long") for at, n in ((1, 3), (5, 2), (8, 4)))
    used = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    number = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1
    new = permute_number(number, (898 * 99, 9999), key, "social security")
    place = F.floor(new / (99 * 9999))
    parts = [(place + F.when(place >= 665, 2).otherwise(1), 3), (F.floor(new / 9999) % 99 + 1, 2), (new % 9999 + 1, 4)]
    return F.when(used, F.concat_ws("-", *(F.lpad(p.cast("string"), n, "0") for p, n in parts))).otherwise(value)


def _remainder(text: Column) -> Column:
    """Account text as a number (A is 10, Z is 35), modulo 97."""
    def step(rest, char):
        digit = F.instr(F.lit(DIGITS + UPPER), char) - 1
        return (rest * F.when(digit > 9, 100).otherwise(10) + digit) % 97
    return F.aggregate(F.split(text, ""), F.lit(0), step)


def account_pseudonym(value: Column, key: str) -> Column:
    """The country stays, and so do the kinds of all characters; the check digits are worked out anew."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, rest = F.substr(plain, F.lit(1), F.lit(2)), F.substr(plain, F.lit(5))
    new = permute_text(rest, key, "account")
    check = F.lpad((98 - _remainder(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")
    valid = _remainder(F.concat(rest, F.substr(plain, F.lit(1), F.lit(4)))) == 1
    return F.when(valid, _spread(F.concat(country, check, new), value, "[A-Z0-9]")).otherwise(value)


def phone_pseudonym(value: Column, key: str) -> Column:
    """The country code stays; separators too."""
    code = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[^0-9])|^\+[0-9]", 0)
    return F.concat(code, permute_text(F.substr(value, F.length(code) + 1), key, "phone"))


def email_pseudonym(value: Column, key: str) -> Column:
    """The part before the @ is replaced; the domain stays."""
    name = F.substring_index(value, "@", 1)
    return F.concat(permute_text(name, key, "email"), F.substr(value, F.length(name) + 1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; values that fail validation stay as they are."""
    return (F.when(value.contains("@"), email_pseudonym(value, key))
            .when(value.startswith("+"), phone_pseudonym(value, key))
            .when(value.rlike("^[A-Z]"), account_pseudonym(value, key))
            .when(value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), date_pseudonym(value, key, "yyyy-MM-dd"))
            .when(value.rlike("^[0-9]{2}/[0-9]{2}/"), date_pseudonym(value, key, "MM/dd/yyyy", "dd/MM/yyyy"))
            .when(value.rlike("^[0-9]{2}[.][0-9]{2}[.][0-9]{4}$"), date_pseudonym(value, key, "dd.MM.yyyy"))
            .when(value.rlike("^[0-9]{3}-[0-9]{2}-"), social_pseudonym(value, key))
            .when(value.rlike("^[(]|^[0-9]{3}[-.][0-9]{3}[-.][0-9]{4}$"), permute_text(value, key, "phone"))
            .when(value.contains("."), address_pseudonym(value, key))
            .otherwise(card_pseudonym(value, key)))


def _parts(docs: DataFrame, key: str) -> DataFrame:
    """The rows with ``_found``, the values in their text, and ``_text``, the text with pseudonyms."""
    found = docs.withColumn("_found", F.regexp_extract_all(F.col("text"), F.lit(ANY), F.lit(0)))
    new = found.withColumn("_new", F.transform("_found", lambda v: pseudonym(v, key)))
    pieces = F.split(F.col("text"), ANY, -1)
    woven = F.array_join(F.flatten(F.zip_with(pieces, F.col("_new"), lambda p, n: F.array(p, F.coalesce(n, F.lit(""))))), "")
    return new.withColumn("_text", F.when(F.size("_found") > 0, woven).otherwise(F.col("text")))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """The document rows with pseudonyms in ``text``; all columns stay, in their order.

    A NULL or empty text stays as it is; so do numbers and dates that fail
    validation.  Rows are independent of each other: no shuffle.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col("text"))
    return (_parts(packed, key).select(F.col("_row").withField("text", F.col("_text")).alias("_row"))
            .select("_row.*"))


def pseudonym_report(docs: DataFrame, key: str) -> DataFrame:
    """Per document row: doc_id, the new text, and how many values were found and replaced."""
    done = _parts(docs.select("doc_id", "text"), key)
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return done.select("doc_id", F.col("_text").alias("text"),
                       F.coalesce(F.when(F.size("_found") >= 0, F.size("_found")), F.lit(0)).cast("long").alias("n_found"),
                       F.coalesce(F.when(F.size("_found") > 0, changed), F.lit(0)).cast("long").alias("n_replaced"))
