"""The sales forecast: steady states, gaps, and accuracy against repeating last year."""

import datetime as dt

from starmart.plans import forecast
from starmart.plans.jobs import _snapshot_with_type, load_star


def _sales(spark, rows):
    return spark.createDataFrame(rows, "State string, Date date, TransactionValue double")


def test_steady_sales_are_forecast_as_they_are(spark):
    # Made-up sales: two of 50 each month, and a state with a single sale without a value.
    months = [dt.date(y, m, 3) for y in range(2022, 2026) for m in range(1, 13)]
    rows = [(None, d, 50.0) for d in months for _ in range(2)] + [("Lone", months[5], None)]
    history = forecast.monthly_history(_sales(spark, rows)).cache()
    window, weight = forecast.fit(history)
    got = {r["State"]: (r["n"], r["v"]) for r in history.select(
        "State", forecast.expected("sales", 48, 50, window, weight).alias("n"), forecast.expected("value", 48, 50, window, weight).alias("v")
    ).collect()}
    assert abs(got[None][0] - 2) < 1e-9 and abs(got[None][1] - 100) < 1e-9
    assert got["Lone"][0] >= 0 and got["Lone"][1] == 0


def test_forecast_covers_every_state_and_no_later_sale_counts(spark, small_dir):
    rows = forecast.forecast_sales(spark, small_dir).collect()
    snapshot = _snapshot_with_type(load_star(spark, small_dir)[1])
    states = {r["State"] for r in snapshot.where("TransactionType = 'Sale'").select("State").distinct().collect()}
    assert {r["State"] for r in rows} == states and len(rows) == 6 * len(states)
    assert all(r["ForecastSales"] >= 0 and r["ForecastValue"] >= 0 for r in rows)
    one = [("A", dt.date(2025, 3, 1), 9.0)]
    later = one + [("A", dt.date(2026, 1, 5), 1e9)]
    assert forecast.monthly_history(_sales(spark, later)).collect() == forecast.monthly_history(_sales(spark, one)).collect()
