"""Scalar column helpers: name cleaning, surrogate keys, time parts, platforms."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Open end of a validity interval.
OPEN_END = dt.date(9999, 12, 31)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_name(c: Column | str) -> Column:
    """Remove every double quote, then every pair of adjacent backslashes.

    Pairs are removed left to right, so a single backslash stays and three
    leave one. Case, spaces and Unicode are kept; NULL stays NULL.
    """
    no_quotes = F.replace(_col(c), F.lit('"'), F.lit(""))
    return F.replace(no_quotes, F.lit("\\\\"), F.lit(""))


def surrogate_key(*cols: Column | str) -> Column:
    """Deterministic text key of an ordered tuple of columns.

    Each part is written as ``N`` for NULL or ``S<bytes>:<text>``, so the
    encoding is injective: ``(a, NULL)`` and ``(NULL, a)`` differ, and no
    separator inside a value can make two tuples collide. The MD5 of that
    text is the key.
    """
    return F.md5(_joined(cols))


def _joined(cols: Sequence[Column | str]) -> Column:
    parts = []
    for c in cols:
        text = _col(c).cast("string")
        parts.append(F.when(text.isNull(), F.lit("N"))
                     .otherwise(F.concat(F.lit("S"), F.octet_length(text).cast("string"), F.lit(":"), text)))
    return F.concat(*parts)


def row_digest(df: DataFrame) -> Column:
    """32 bytes that are equal for equal rows of ``df``, NULL being equal to NULL, to shuffle in place of whole rows."""
    # Adding 0 turns a negative zero, which equals zero, into the same text.
    cols = [F.col(f"`{name}`") + F.lit(0).cast(kind) if kind in ("double", "float") else F.col(f"`{name}`") for name, kind in df.dtypes]
    return F.unhex(F.sha2(_joined(cols), 256))


def round6(c: Column | str) -> Column:
    """Coordinates rounded half away from zero to 6 decimals, as doubles."""
    return F.round(_col(c), 6).cast("double")


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp; jobs run with the session zone set to UTC."""
    return F.to_date(_col(c))


def hour_key(c: Column | str) -> Column:
    """Epoch seconds of the timestamp truncated to the hour."""
    return F.unix_seconds(F.date_trunc("hour", _col(c)))


def time_parts(c: Column | str) -> dict[str, Column]:
    ts = _col(c)
    return {"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts), "hour": F.hour(ts)}


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, treating NULL as equal only to NULL."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~a.eqNullSafe(b)
    return out


def coalesce_text(c: Column | str, default: str = "NA") -> Column:
    return F.coalesce(_col(c), F.lit(default))


def platform(user_agent: Column | str) -> Column:
    """Client platform from a user agent, by the first substring that matches.

    Tests are case-sensitive; surrounding quotes and spaces do not change the
    outcome of a substring test. A NULL agent is 'Unknown'.
    """
    ua = _col(user_agent)
    return (F.when(ua.isNull(), F.lit("Unknown"))
            .when(ua.contains("iPhone") | ua.contains("iPad"), F.lit("iOS"))
            .when(ua.contains("Android"), F.lit("Android"))
            .when(ua.contains("CrOS"), F.lit("ChromeOS"))
            .when(ua.contains("Windows"), F.lit("Windows"))
            .when(ua.contains("Macintosh"), F.lit("macOS"))
            .when(ua.contains("Linux"), F.lit("Linux"))
            .otherwise(F.lit("Other")))
