"""Helpers to compare query results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


class Approx(float):
    """A float equal to any other within a relative 1e-9 (sums in a different order differ in
    the last digits); it sorts and prints by its first ten significant digits."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return hash(f"{float(self):.10g}")

    def __str__(self):
        return f"{float(self):.10g}"


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else Approx(value)
    if isinstance(value, decimal.Decimal):
        return Approx(float(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalised(rows) -> list:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list:
    return normalised([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list:
    return normalised(con.execute(sql).fetchall())
