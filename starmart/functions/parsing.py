"""Column expressions that turn raw export text into typed values.

All of them are plain Catalyst expressions (no Python UDFs), so they stay inside
whole-stage code generation and never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/four-digit-year with one or two digit month and day; ISO text,
# two-digit years and impossible dates do not parse.
US_DATE_FORMAT = "M/d/yyyy"

# A plain decimal number: optional sign, digits with an optional fraction, no
# exponent, no surrounding spaces, no suffix letters.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# A decimal number with an optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters kept when scrubbing formatted amounts such as "$1,200.50".
SCRUB_KEEP = r"[^0-9.\-]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_us_date(c: str | Column) -> Column:
    """Parse ``M/d/yyyy`` text (zero padding allowed) to a date; anything else is NULL."""
    c = _col(c)
    return F.try_to_date(c.cast("string"), US_DATE_FORMAT)


def to_number(c: str | Column, fill: float | None = None, as_int: bool = False) -> Column:
    """Parse a number safely; junk, NaN and infinities become NULL (or ``fill``).

    Only plain decimal text (optionally with an exponent) parses, so suffixes
    such as ``12d`` and words such as ``NaN`` never do.  With ``as_int`` the
    value is rounded half-to-even and returned as a long.
    """
    text = _col(c).cast("string")
    value = F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
    if as_int:
        value = F.bround(value, 0).try_cast("long")
    if fill is not None:
        value = F.coalesce(value, F.lit(int(fill) if as_int else float(fill)))
    return value


def normalize_zip(c: str | Column) -> Column:
    """Warehouse zip code: a plain number rounded half-to-even, as text without
    leading zeros; NULL and anything else give ``'0'``."""
    c = _col(c).cast("string")
    rounded = F.bround(c.try_cast("double"), 0).try_cast("long").cast("string")
    return F.coalesce(F.when(c.rlike(PLAIN_NUMBER), rounded), F.lit("0"))


def scrub_number(c: str | Column) -> Column:
    """Parse an exported amount: a clean number parses as is; otherwise every
    character but digits, ``.`` and ``-`` is stripped first (``$1,200.50``)."""
    c = _col(c).cast("string")
    direct = to_number(c)
    scrubbed = to_number(F.regexp_replace(c, SCRUB_KEEP, ""))
    return F.coalesce(direct, scrubbed)
