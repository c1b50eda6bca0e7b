"""Lenient casts and text predicates over named columns.

The casts never fail a job: text that does not follow the rule becomes NULL. The rules are
stated explicitly instead of relying on Spark's own cast, which accepts forms such as
``2023``, ``2023-05-29 junk`` or ``1d`` that a feed should not let through. Each function
returns one SQL expression (a single call into the JVM to build, compiled with the rest of
the projection).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspring.functions._util import ident, quote

# Trimmed ISO-like day, '-' or '/' between the parts, optional time of day after one space.
DATE_PATTERN = (
    r"^([0-9]{4})([-/])([0-9]{2})\2([0-9]{2})"
    r"( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?$"
)

# Trimmed number: optional sign, digits, optional decimal part, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# US-style day as delivered by partner reports: MM/DD/YYYY.
US_DATE_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"

# Surrounding white space (spaces, tabs, line breaks).
EDGE_SPACE = r"^\s+|\s+$"

MICROS_PER_DAY = 86_400_000_000


def trimmed_sql(col: str) -> str:
    return f"regexp_replace({ident(col)}, {quote(EDGE_SPACE)}, '')"


def _day_sql(t: str, pattern: str, year: int, month: int, day: int) -> str:
    p = quote(pattern)
    parts = ", ".join(f"regexp_extract({t}, {p}, {i})" for i in (year, month, day))
    return f"case when {t} rlike {p} then try_to_date(concat_ws('-', {parts}), 'yyyy-MM-dd') end"


def safe_date(col: str) -> Column:
    """Date of a trimmed ``YYYY-MM-DD`` or ``YYYY/MM/DD`` text with an optional time of day.

    Anything else (``MM/DD/YYYY``, ``unknown``, ``2021-02-30``, blank) gives NULL. Dates in
    the future are kept.
    """
    return F.expr(_day_sql(trimmed_sql(col), DATE_PATTERN, 1, 3, 4))


def safe_us_date(col: str) -> Column:
    """Date of a trimmed ``MM/DD/YYYY`` text, NULL unless it is a real calendar day."""
    return F.expr(_day_sql(trimmed_sql(col), US_DATE_PATTERN, 3, 1, 2))


def safe_double(col: str) -> Column:
    """Double of a trimmed number text, NULL on anything else.

    ``n/a``, ``1,278``, blank, ``NaN`` and ``Infinity`` (also from overflowing exponents)
    give NULL; negative values and zero are kept.
    """
    t = trimmed_sql(col)
    v = f"try_cast({t} as double)"
    return F.expr(
        f"case when {t} rlike {quote(NUMBER_PATTERN)} and not isnan({v}) "
        f"and abs({v}) != double('Infinity') then {v} end"
    )


def utc_date(ts: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.expr(f"date_from_unix_date(cast(floor(unix_micros({ident(ts)}) / {MICROS_PER_DAY}) as int))")


def has_digit(col: str) -> Column:
    """True when the text contains an ASCII digit anywhere; NULL stays NULL."""
    return F.expr(f"{ident(col)} rlike '[0-9]'")


def is_blank(col: str) -> Column:
    """True for a non-NULL text that is empty or only white space."""
    return F.expr(f"{ident(col)} rlike {quote(r'^\s*$')}")
