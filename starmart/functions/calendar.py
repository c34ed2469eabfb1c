"""Calendar parts, ages and the banding rules used by the dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def block_week(d: str | Column) -> Column:
    """Week of the year counted in 7-day blocks from 1 January (1 Jan is week 1)."""
    d = _col(d)
    return (F.floor((F.dayofyear(d) - 1) / 7) + 1).cast("long")


def calendar_columns(d: str | Column) -> dict[str, Column]:
    d = _col(d)
    return {
        "Year": F.year(d).cast("long"),
        "Quarter": F.quarter(d).cast("long"),
        "Month": F.month(d).cast("long"),
        "Week": block_week(d),
        "Day": F.dayofmonth(d).cast("long"),
    }


def years_since(d: str | Column, as_of: dt.date) -> Column:
    """Whole calendar years from ``d`` to ``as_of``, ignoring the day of the year."""
    return (F.lit(as_of.year) - F.year(_col(d))).cast("long")


# Age bands, left-closed: [0, 20) [20, 45) [45, 65) [65, inf).
AGE_BANDS = ((0, "Young"), (20, "Adult"), (45, "Middle Aged"), (65, "Senior"))


def age_category(age: str | Column) -> Column:
    age = _col(age)
    expr = F.when(age.isNull() | (age < AGE_BANDS[0][0]), F.lit(None).cast("string"))
    for (low, label), (high, _) in zip(AGE_BANDS, AGE_BANDS[1:]):
        expr = expr.when(age < high, label)
    return expr.otherwise(AGE_BANDS[-1][1])


# Condition bands, right-closed over the rating: [0, 3] (3, 7] (7, 10].
CONDITION_BANDS = ((0, 3, "Poor"), (3, 7, "Average"), (7, 10, "Excellent"))


def condition_category(rating: str | Column) -> Column:
    """Condition band of a 1..10 rating; a NULL rating counts as 0 (Poor)."""
    r = F.coalesce(_col(rating).cast("double"), F.lit(0.0))
    low, high, label = CONDITION_BANDS[0]
    expr = F.when((r >= low) & (r <= high), label)
    for low, high, label in CONDITION_BANDS[1:]:
        expr = expr.when((r > low) & (r <= high), label)
    return expr


FREQUENCIES = ("D", "W", "M", "Q", "Y")


def period_label(d: str | Column, freq: str = "M") -> Column:
    """Label of the calendar period containing ``d``.

    D ``2023-06-20``, W ``2023-06-19/2023-06-25`` (Monday to Sunday),
    M ``2023-06``, Q ``2023Q2``, Y ``2023``.
    """
    d = _col(d)
    freq = freq.upper()
    if freq == "D":
        return F.date_format(d, "yyyy-MM-dd")
    if freq == "W":
        monday = F.date_sub(d, (F.dayofweek(d) + 5) % 7)
        return F.concat_ws(
            "/", F.date_format(monday, "yyyy-MM-dd"),
            F.date_format(F.date_add(monday, 6), "yyyy-MM-dd"),
        )
    if freq == "M":
        return F.date_format(d, "yyyy-MM")
    if freq == "Q":
        return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))
    if freq == "Y":
        return F.year(d).cast("string")
    raise ValueError(f"unknown frequency {freq!r}; use one of {FREQUENCIES}")
