"""Forecast of monthly sales per state for the dashboard.

A state's forecast blends two averages of its own history: its level over the last
months and what the same calendar month brought in earlier years.  How far back the
level looks and how much the calendar month counts is fitted by forecasting half-years
that are already known.  Both parts are averages, so steady sales are forecast as they are.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.jobs import _snapshot_with_type, load_star
from starmart.session import materialize, new_version

FIRST_YEAR, LAST_YEAR = 2022, 2025
MONTHS = 12 * (LAST_YEAR - FIRST_YEAR + 1)
HORIZON = 6
#: Months that the level may look back, and weights that the calendar month may have.
WINDOWS, SEASON_WEIGHTS = (12, 24, MONTHS), (0.0, 0.25, 0.5)


def monthly_history(sales: DataFrame) -> DataFrame:
    """Per State the number and value of sales in each month, as arrays without gaps."""
    month = (F.year("Date") - FIRST_YEAR) * 12 + F.month("Date") - 1
    per_month = sales.where(F.year("Date").between(FIRST_YEAR, LAST_YEAR)).groupBy("State", month.alias("month")).agg(
        F.count(F.lit(1)).cast("double").alias("sales"), F.coalesce(F.sum("TransactionValue"), F.lit(0.0)).cast("double").alias("value")
    )
    found = per_month.groupBy("State").agg(F.map_from_entries(F.collect_list(F.struct("month", F.struct("sales", "value")))).alias("found"))

    def filled(name: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(MONTHS - 1)), lambda m: F.coalesce(F.try_element_at("found", m).getField(name), F.lit(0.0)))

    return found.select("State", filled("sales").alias("sales"), filled("value").alias("value"))


def _mean(values: list[Column]) -> Column:
    return sum(values[1:], values[0]) / len(values)


def expected(history: str, known: int, month: int, window: int, season_weight: float) -> Column:
    """What ``month`` brings, judged from the first ``known`` months of an array column."""
    level = _mean([F.col(history)[m] for m in range(max(0, known - window), known)])
    same_month = _mean([F.col(history)[m] for m in range(month % 12, known, 12)])
    return (1 - season_weight) * level + season_weight * same_month


def fit(history: DataFrame) -> tuple[int, float]:
    """The window and season weight with the least squared error over the last two half-years."""
    choices = list(product(WINDOWS, SEASON_WEIGHTS))
    errors = []
    for window, weight in choices:
        misses = [
            F.pow(expected("value", known, known + h, window, weight) - F.col("value")[known + h], F.lit(2.0))
            for known in (MONTHS - 2 * HORIZON, MONTHS - HORIZON) for h in range(HORIZON)
        ]
        errors.append(F.sum(sum(misses[1:], misses[0])))
    found = history.agg(*[e.alias(f"e{i}") for i, e in enumerate(errors)]).first()
    return min(zip(found, choices), key=lambda x: (x[0] is None, x[0] or 0.0))[1]


def forecast_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, save the model and publish the forecast; the newest published one counts."""
    snapshot = _snapshot_with_type(load_star(spark, base_dir)[1])
    history = materialize(monthly_history(snapshot.where(F.col("TransactionType") == "Sale")), "monthly-sales")
    window, weight = fit(history)
    model = spark.createDataFrame([(window, weight)], "window_months int, season_weight double")
    model.write.mode("overwrite").parquet(new_version(spark, "sales-forecast-model", base_dir))
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(f"{LAST_YEAR + 1}-{h + 1:02d}").alias("Period"),
            F.greatest(F.lit(0.0), expected("sales", MONTHS, MONTHS + h, window, weight)).alias("ForecastSales"),
            F.greatest(F.lit(0.0), expected("value", MONTHS, MONTHS + h, window, weight)).alias("ForecastValue"),
        )
        for h in range(HORIZON)
    ])).alias("f")
    path = new_version(spark, "sales-forecast", base_dir)
    history.select("State", rows).select("State", "f.*").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
