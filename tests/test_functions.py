"""Column functions on the edge cases of raw exports."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions.calendar import (
    age_category, block_week, condition_category, period_label,
)
from starmart.functions.parsing import normalize_zip, parse_us_date, scrub_number, to_number


def _one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_us_dates(spark):
    got = _one_col(spark, ["6/1/2023", "06/01/2023", "2023-06-01", "2/30/2023", "6/1/23", "not a date", None],
                   "string", parse_us_date)
    d = dt.date(2023, 6, 1)
    assert got == [d, d, None, None, None, None, None]


def test_whole_numbers(spark):
    got = _one_col(spark, ["473.0", "0.5", "1.5", "2.5", "x", "NaN", "12d", None], "string",
                   lambda c: to_number(c, fill=0, as_int=True))
    assert got == [473, 0, 2, 2, 0, 0, 0, 0]


def test_zip_codes(spark):
    got = _one_col(spark, ["01905", "10001.0", "10001-1234", "N/A", "NaN", " 123", None], "string", normalize_zip)
    assert got == ["1905", "10001", "0", "0", "0", "0", "0"]


def test_scrubbed_amounts(spark):
    got = _one_col(spark, ["$1,200.50", "1.2E7", "n/a", "1-2"], "string", scrub_number)
    assert got == [1200.5, 12000000.0, None, None]


def test_block_weeks(spark):
    days = [dt.date(2022, 1, 1), dt.date(2022, 1, 7), dt.date(2022, 1, 8), dt.date(2024, 12, 30)]
    assert _one_col(spark, days, "date", block_week) == [1, 1, 2, 53]


def test_age_bands(spark):
    got = _one_col(spark, [-1, 19, 20, 44, 45, 64, 65, None], "long", age_category)
    assert got == [None, "Young", "Adult", "Adult", "Middle Aged", "Middle Aged", "Senior", None]


def test_condition_bands(spark):
    got = _one_col(spark, [None, 3.0, 3.2, 7.0, 7.2, 10.0, 11.0, -0.5], "double", condition_category)
    assert got == ["Poor", "Poor", "Average", "Average", "Excellent", "Excellent", None, None]


def test_period_labels(spark):
    d = [dt.date(2023, 6, 20)]
    labels = {f: _one_col(spark, d, "date", lambda c, f=f: period_label(c, f))[0] for f in "DWMQY"}
    assert labels == {"D": "2023-06-20", "W": "2023-06-19/2023-06-25", "M": "2023-06", "Q": "2023Q2", "Y": "2023"}
