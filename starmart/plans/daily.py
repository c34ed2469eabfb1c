"""The daily run: take in new and corrected rows, bring what is stored up to date, report what changed.

Three results are kept at one place across runs: the current listings, the warehouse
snapshot with its dimension keys, and the monthly trend.  A run that fails leaves the last
complete ones readable and can be repeated; a delivery taken in twice changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import reports
from starmart.plans.activity import CurrentListings
from starmart.plans.refresh import StoredWarehouse
from starmart.plans.warehouse import DEFAULT_END, DEFAULT_START
from starmart.session import kept_dir, latest_version, new_version


def count_changes(before: DataFrame | None, after: DataFrame | None, keys: Sequence[str]) -> tuple[int, int, int]:
    """How many keys were added, altered in any other column, and removed.

    Missing values are equal, and so are doubles within a billionth of each other.
    """
    if before is None or after is None:
        return (after.count() if after else 0), 0, (before.count() if before else 0)
    other = [c for c in after.columns if c not in keys]
    same = F.lit(True)
    for c in other:
        a, b = F.col(f"old.{c}"), F.col(f"new.{c}")
        equal = a.eqNullSafe(b)
        if dict(after.dtypes)[c] == "double":
            equal = equal | F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
        same = same & equal
    pack = lambda df, name: df.select(*keys, F.struct(*other).alias(name))
    pairs = pack(before, "old").join(pack(after, "new"), list(keys), "full")
    found = pairs.agg(
        F.count_if(F.col("old").isNull()), F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~same), F.count_if(F.col("new").isNull())
    ).first()
    return tuple(found)


def _update_listings(spark: SparkSession, store: str, delivery: dict[str, DataFrame]) -> tuple[int, int, int, int]:
    """Merge the delivered listings; returns the number stored and what ``count_changes`` finds."""
    listings = CurrentListings(spark, kept_dir(spark, "daily-listings", store))
    changes = 0, 0, 0
    if "property" in delivery:
        touched = [df and listings.values(df) for df in listings.merge(delivery["property"], stored=True)]
        changes = count_changes(*touched, ["property_id"])
    return sum(p.rows for p in listings.table.parts()), *changes


def _update_trend(spark: SparkSession, store: str, warehouse: StoredWarehouse) -> tuple[int, int, int, int]:
    """Store the monthly trend anew; returns its number of rows and what ``count_changes`` finds."""
    known = latest_version(spark, "daily-trend", store)
    path = new_version(spark, "daily-trend", store)
    if not warehouse.snapshot.parts():
        return 0, 0, 0, 0
    reports.trend_by_period(warehouse.snapshot.current()).write.mode("overwrite").parquet(path)
    trend = spark.read.parquet(path)
    return trend.count(), *count_changes(known and spark.read.parquet(known), trend, ["Period"])


def daily_update(
    spark: SparkSession, store: str, delivery: dict[str, DataFrame], start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Take one delivery into everything stored under the name ``store``.

    Returns and stores one row per result: its number of rows and how many keys the run
    added, changed and removed.
    """
    warehouse = StoredWarehouse(spark, store)
    with ThreadPoolExecutor(4) as pool:  # the listings don't depend on the warehouse, nor its keys, changes and trend on each other
        listings = pool.submit(_update_listings, spark, store, delivery)
        touched = warehouse.refresh(delivery, start, end)
        keys = pool.submit(warehouse.refresh_keys)
        trend = pool.submit(_update_trend, spark, store, warehouse)
        changes = count_changes(*touched, ["SourceID", "TransactionType"])
        keys.result()
        report = [
            ("current_listings", *listings.result()),
            ("warehouse", sum(p.rows for p in warehouse.snapshot.parts()), *changes),
            ("trend_by_period", *trend.result()),
        ]
    path = new_version(spark, "daily-report", store)
    spark.createDataFrame(report, "result string, rows long, added long, changed long, removed long").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
