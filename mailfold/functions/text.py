"""String expressions used across the operators.

All helpers return Spark ``Column`` expressions, so they run inside
whole-stage code generation rather than in Python.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters that have case; a title-cased word starts after any other character.
_NOT_CASED = r"([^\p{Lu}\p{Ll}\p{Lt}])"
_SPLIT_MARK = "\u0001"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def or_empty(c) -> Column:
    """NULL as empty text."""
    return F.coalesce(col(c), F.lit(""))


def lower_text(c) -> Column:
    """Lower-cased text, NULL as empty."""
    return F.lower(or_empty(c))


def strip(c) -> Column:
    """Remove surrounding white space, tabs and newlines included (``trim`` keeps them)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def blank_to_null(c) -> Column:
    """NULL for NULL, empty or all-white-space text."""
    s = strip(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def has(c, term: str) -> Column:
    """Substring test (``instr`` would count the characters up to the term, which takes several times as long)."""
    return col(c).contains(term)


def contains_any(c, terms: Iterable[str]) -> Column:
    """True when the text holds any of the terms; callers lower-case both sides."""
    terms = list(terms)
    if not terms:
        return F.lit(False)
    return reduce(lambda a, b: a | b, (has(c, t) for t in terms))


def count_terms(c, terms: Iterable[str], weight: int = 1) -> Column:
    """Number of distinct terms found in the text, times ``weight``."""
    terms = list(terms)
    if not terms:
        return F.lit(0).cast("long")
    total = reduce(lambda a, b: a + b, (F.when(has(c, t), 1).otherwise(0) for t in terms))
    return (total * weight).cast("long")


def title_case(c) -> Column:
    """Python-style title case: a cased letter after any non-cased character is upper-cased.

    ``initcap`` only starts words after spaces (``4ocean`` stays ``4ocean``);
    here ``blue-fox`` gives ``Blue-Fox`` and ``4ocean`` gives ``4Ocean``.
    """
    marked = F.regexp_replace(col(c), _NOT_CASED, "$1" + _SPLIT_MARK)
    pieces = F.split(marked, _SPLIT_MARK)
    cased = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                     F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def round_half_up(c, places: int) -> Column:
    """Decimal rounding with ties away from zero, as the reports publish it."""
    return F.round(col(c).cast("double"), places)


def pct(numerator, denominator, places: int | None = None) -> Column:
    """100 * n / d as a double; NULL when d is 0."""
    value = F.try_divide(col(numerator).cast("double") * 100.0, col(denominator).cast("double"))
    return value if places is None else F.round(value, places)


def regex_escape(term: str) -> str:
    """Quote a literal for a Java regular expression."""
    return r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"
